"""Toxicity scoring based on abusive terms and their context.

Lexicon terms are fuzzy-matched to catch misspellings. Each hit is scored by its term weight and a context
factor, so a quoted insult contributes little. Logistic regression maps the total and its density to a
probability. Scoring takes a single pass over the texts and needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redtag.llm.intermediates import checkpoint_compacted
from redtag.llm.labels import is_held_out, sample_labels
from redtag.llm.lexicon import Lexicon, learn_lexicon
from redtag.llm.logistic import LinearModel, as_matrix, fit_logistic, probability
from redtag.llm.rows import let, with_fields

_TEXTS_PER_FILE = 2_000

# Default without labels: one direct insult flags a short comment as toxic, and about three flag a 1,000-word text.
_DEFAULT_MODEL = LinearModel(np.array([2.0, 3.0]), -3.5)


def _features() -> Column:
    """Build log-scaled features from the weighted hit count, in total and per 100 words.

    A pseudocount of 50 words smooths the density for short texts.
    """
    weighted_hits = F.aggregate(
        "hits", F.lit(0.0), lambda acc, hit: acc + hit.weight * hit.context
    )
    return let(
        weighted_hits,
        lambda total: F.array(
            F.log1p(total), F.log1p(100 * total / (F.col("n_words") + 50))
        ),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon-based toxicity classifier. The default uses a small lexicon of English insults and needs no labels."""

    lexicon: Lexicon = Lexicon()
    curve: LinearModel = _DEFAULT_MODEL

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        max_fit_rows: int = 30_000,
        max_terms: int = 5_000,
        max_benign_words: int = 100_000,
    ) -> "ToxicityModel":
        """Return an updated model, trained on ``labels.toxic`` for at most ``max_fit_rows`` non-holdout documents.

        Learns up to ``max_terms`` words and stems in any language, and up to ``max_benign_words`` benign words
        that resemble them. These limits bound the broadcast size. Duplicate texts are counted once, and the
        model is unchanged if there are no valid labels.
        """
        train_labels = sample_labels(
            docs, labels.filter(~is_held_out()), "toxic", max_fit_rows
        )
        labelled = docs.select("doc_id", "text").join(train_labels, "doc_id")
        labelled = checkpoint_compacted(
            labelled.groupBy("doc_id", "label").agg(F.min("text").alias("text")),
            _TEXTS_PER_FILE,
        )
        deduped_ids = (
            labelled.groupBy(F.xxhash64("text", "label"))
            .agg(F.min("doc_id").alias("doc_id"))
            .select("doc_id")
        )
        sample = labelled.join(F.broadcast(checkpoint_compacted(deduped_ids)), "doc_id")

        lexicon = learn_lexicon(sample, self.lexicon, max_terms, max_benign_words)
        with_hits = with_fields(sample, lexicon.found_in_text(docs.sparkSession))
        rows = (
            with_hits.select("doc_id", "label", _features().alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        features = as_matrix(rows["features"], len(self.curve.weights))
        return ToxicityModel(
            lexicon, fit_logistic(features, rows["label"].to_numpy(), 1.0, self.curve)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, the lexicon ``hits`` in the full ``text``, and the toxicity probability ``score``.

        The score depends only on the text. A null or empty text is scored like any other text with no hits.
        """
        with_hits = with_fields(docs, self.lexicon.found_in_text(docs.sparkSession))
        return with_hits.withColumn(
            "score", probability(self.curve.margin(_features()))
        )
