"""Fitted classifiers and the model that bundles them with their feature preprocessing."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from redtag.errors import InvalidInputError, MissingInputError
from redtag.functions.sql import array, with_pushdown_barrier, literal, total
from redtag.learning.calibration import Sigmoid, logistic
from redtag.learning.candidates import ScoreAggregation
from redtag.learning.linear import LinearModel
from redtag.learning.preparation import (
    FEATURES_COLUMN,
    Preparation,
    with_paired_categories,
)
from redtag.learning.trees import TreeEnsemble
from redtag.operators.frames import with_columns
from redtag.schema import CLASSES, PROBABILITIES
from redtag.session import run_concurrently, map_concurrently
from redtag.sources.documents import read_json, write_json
from redtag.sources.storage import get_current_version_dir, publishing


@dataclass(frozen=True)
class Classifier:
    """The models produced by one fit, covering the class ``codes`` present in its training data.

    ``paired_blocks`` is ``Preparation.blocks`` if the models were fitted on paired categories, otherwise empty.
    """

    combination: ScoreAggregation
    codes: Sequence[int]
    parts: Sequence[Model]
    sigmoids: Sequence[Sigmoid] = ()
    paired_blocks: Sequence[int] = ()

    @property
    def binned(self) -> bool:
        """Whether this wraps a single tree ensemble trained on binned rows instead of MLlib models."""
        return any(isinstance(model, TreeEnsemble) for model in self.parts)

    @property
    def solved(self) -> bool:
        """Whether this wraps a single logistic model fitted with Newton's method instead of MLlib models."""
        return any(isinstance(model, LinearModel) for model in self.parts)

    def with_scores(self, df: DataFrame, column: str) -> DataFrame:
        """Add an array column with a score per class in ``codes``: its vote fraction or one-vs-rest log-odds."""
        raw_cols = [f"_output_{i}" for i in range(len(self.parts))]
        if self.paired_blocks:
            df = with_paired_categories(
                with_columns(df, _unpaired=FEATURES_COLUMN), self.paired_blocks
            )
        for raw_col, model in zip(raw_cols, self.parts):
            predictions_df = model.transform(df).withColumn(
                raw_col, vector_to_array("rawPrediction")
            )
            df = predictions_df.drop("rawPrediction", "probability", "prediction")
        if self.paired_blocks:
            df = df.drop(FEATURES_COLUMN).withColumnRenamed(
                "_unpaired", FEATURES_COLUMN
            )
        labels = range(len(self.codes))
        if not raw_cols:
            scores = "array(1D)"
        elif self.combination is ScoreAggregation.SOFTMAX:
            scores = array(
                _one_vs_rest_log_odds([f"{raw_cols[0]}[{label}]" for label in labels])
            )
        elif self.combination is ScoreAggregation.ONE_AGAINST_REST:
            # Boosted trees output half the log-odds.
            margins = (
                f"{raw_cols[0]}[{label}]" if self.binned else f"{raw_cols[label]}[1]"
                for label in labels
            )
            scores = array(f"2 * {margin}" for margin in margins)
        else:
            n_trees = sum(model.getNumTrees for model in self.parts)
            scores = array(
                f"{total(f'{raw_col}[{label}]' for raw_col in raw_cols)} / {n_trees}"
                for label in labels
            )
        return with_columns(df, **{column: with_pushdown_barrier(scores)}).drop(
            *raw_cols
        )

    def with_probabilities(self, df: DataFrame, column: str) -> DataFrame:
        """Add an array of four probabilities in class order; a class unseen in training gets 0."""
        scores = [f"{column}[{label}]" for label in range(len(self.codes))]
        if self.sigmoids:
            log_odds = (
                f"{literal(s.slope)} * {x} + {literal(s.intercept)}"
                for s, x in zip(self.sigmoids, scores)
            )
            raw_probs = list(map(logistic, log_odds))
        else:
            raw_probs = (
                scores
                if self.combination is ScoreAggregation.VOTES
                else list(map(logistic, scores))
            )
        scored_df = with_columns(
            self.with_scores(df, column),
            **{column: with_pushdown_barrier(array(raw_probs))},
        )
        probs = {
            code: f"{raw_prob} / {total(scores)}"
            for code, raw_prob in zip(self.codes, scores)
        }
        return with_columns(
            scored_df,
            **{column: array(probs.get(code, "0D") for code in range(len(CLASSES)))},
        )


def _one_vs_rest_log_odds(margins: Sequence[str]) -> Iterator[str]:
    """Convert softmax margins to one-vs-rest log-odds, since a margin is only meaningful relative to the others."""
    for margin in margins:
        others = [other for other in margins if other != margin]
        max_other = f"array_max({array(others)})"
        yield f"{margin} - {max_other} - ln({total(f'exp({other} - {max_other})' for other in others)})"


def with_mean_probabilities(df: DataFrame, members: Sequence[Classifier]) -> DataFrame:
    """Add the four probability columns, averaged over ``members``."""
    columns = [f"_member_{i}" for i in range(len(members))]
    for column, member in zip(columns, members):
        df = member.with_probabilities(df, column)
    means = {
        name: f"{total(f'{column}[{code}]' for column in columns)} / {len(members)}"
        for code, name in enumerate(PROBABILITIES)
    }
    return with_columns(df, **means).drop(*columns)


@dataclass(frozen=True)
class TriageModel:
    """Feature preprocessing plus either one uncalibrated classifier or an averaged ensemble of calibrated ones."""

    name: str
    preparation: Preparation
    members: Sequence[Classifier]
    class_order: Sequence[str] = CLASSES

    reads_notes: ClassVar[bool] = True

    def score(self, patients_df: DataFrame) -> DataFrame:
        """Add the four probability columns to a batch or streaming DataFrame containing the 38 features."""
        return with_mean_probabilities(
            self.preparation.transform(patients_df), self.members
        ).drop(FEATURES_COLUMN)

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the complete model to ``path``, replacing any previous version."""
        metadata_fields = (
            "combination",
            "codes",
            "sigmoids",
            "paired_blocks",
            "binned",
            "solved",
        )
        members = [
            {name: getattr(member, name) for name in metadata_fields}
            for member in self.members
        ]
        with publishing(spark, path) as version_dir:

            def save_member(index: int) -> None:
                member = self.members[index]
                member_dir = f"{version_dir}/member_{index}"
                if member.binned or member.solved:
                    member.parts[0].save(spark, member_dir)
                else:
                    PipelineModel(list(member.parts)).save(member_dir)

            run_concurrently(
                spark,
                lambda: self.preparation.save(version_dir),
                lambda: map_concurrently(spark, save_member, range(len(members))),
            )
            metadata = {
                "name": self.name,
                "classes": self.class_order,
                "members": members,
            }
            write_json(spark, f"{version_dir}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TriageModel":
        """Load the model published at ``path``."""
        version_dir = get_current_version_dir(spark, path)
        if version_dir is None:
            raise MissingInputError(f"No model is saved at {path}; train one first.")
        metadata = read_json(spark, f"{version_dir}/model.json")
        if tuple(metadata["classes"]) != CLASSES:
            raise InvalidInputError(
                f"The model at {path} was trained for the classes {metadata['classes']}."
            )

        def load_member(index: int) -> Classifier:
            member = metadata["members"][index]
            if member.get("binned"):
                models = [TreeEnsemble.load(spark, f"{version_dir}/member_{index}")]
            elif member.get("solved"):
                models = [LinearModel.load(spark, f"{version_dir}/member_{index}")]
            else:
                models = PipelineModel.load(f"{version_dir}/member_{index}").stages
            sigmoids = [Sigmoid(*params) for params in member["sigmoids"]]
            paired_blocks = member.get("paired_blocks", ())
            return Classifier(
                ScoreAggregation(member["combination"]),
                member["codes"],
                models,
                sigmoids,
                paired_blocks,
            )

        preparation, members = run_concurrently(
            spark,
            lambda: Preparation.load(spark, version_dir),
            lambda: map_concurrently(
                spark, load_member, range(len(metadata["members"]))
            ),
        )
        return cls(metadata["name"], preparation, members, metadata["classes"])
