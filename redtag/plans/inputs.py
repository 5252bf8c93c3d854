"""Input loaders shared across jobs."""

import logging

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import SparkSession

from redtag.errors import MissingInputError
from redtag.learning.model import TriageModel
from redtag.learning.text import collect_stop_words
from redtag.operators.scoring import LinearScorer, Scorer
from redtag.sources.tables import locate_table, read_table

logger = logging.getLogger(__name__)


def load_scorer(
    spark: SparkSession, data_dir: str | None, model_dir: str | None = None
) -> Scorer:
    """Load the trained model from ``model_dir`` if given, otherwise the linear weights from ``data_dir``."""
    if model_dir:
        return TriageModel.load(spark, model_dir)
    if not (data_dir and locate_table(spark, data_dir, "model_weights")):
        raise MissingInputError(
            "The model is absent: name a model folder, or a data folder with model_weights."
        )
    return LinearScorer.from_table(read_table(spark, data_dir, "model_weights"))


def load_stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Load the stop words for text features from ``data_dir``, falling back to Spark's English list."""
    if locate_table(spark, data_dir, "stop_words"):
        return collect_stop_words(read_table(spark, data_dir, "stop_words"))
    logger.warning(
        "%s has no stop_words table; using Spark's English stop words.", data_dir
    )
    # Spark's list omits "via", which appears in nearly every generated note.
    return (*StopWordsRemover.loadDefaultStopWords("english"), "via")
