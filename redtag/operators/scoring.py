"""A linear scorer built from stored weights, and the interface it shares with trained models."""

from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame

from redtag.errors import InvalidInputError, MissingInputError
from redtag.functions.sql import inline, literal, total
from redtag.functions.values import finite
from redtag.operators.decisions import round_scores, with_decision
from redtag.operators.frames import with_columns
from redtag.schema import CLASSES, NUMERIC_FEATURES, PROBABILITIES

INTERCEPT = "intercept"


class Scorer(Protocol):
    """Interface for models that add the four class probabilities to batch or streaming patient data."""

    name: str
    reads_notes: bool

    def score(self, patients_df: DataFrame) -> DataFrame:
        """Return ``patients_df`` with the four probability columns added."""


@dataclass(frozen=True)
class LinearScorer:
    """A linear softmax classifier whose weights are inlined as literals in a single projection."""

    fill_values: dict[str, float]
    weights: dict[str, tuple[float, ...]]

    name: ClassVar[str] = "stored_weights"
    reads_notes: ClassVar[bool] = False

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> "LinearScorer":
        """Load a scorer from a weights table with at most one row for each numeric feature and the intercept."""
        terms = (*NUMERIC_FEATURES, INTERCEPT)
        rows = weights_df.take(len(terms) + 1)
        if not rows:
            raise MissingInputError(
                "The model is absent: its weights table has no rows."
            )
        rows_by_term = {row.feature: row for row in rows}
        if len(rows_by_term) < len(rows) or not set(rows_by_term) <= set(terms):
            raise InvalidInputError(
                "A weights table may list only the numeric features and the intercept, once each."
            )
        ordered_rows = [rows_by_term[term] for term in terms if term in rows_by_term]
        return cls(
            {row.feature: row.fill_value for row in ordered_rows},
            {
                row.feature: tuple(row[f"{name.lower()}_weight"] for name in CLASSES)
                for row in ordered_rows
            },
        )

    def score(self, patients_df: DataFrame) -> DataFrame:
        """Add the four class probabilities, imputing missing values and absent columns from ``fill_values``."""
        input_columns = set(patients_df.columns) - {INTERCEPT}
        inputs = {
            f"_{term}": (
                f"coalesce({finite(term)}, {literal(fill)})"
                if term in input_columns
                else literal(fill)
            )
            for term, fill in self.fill_values.items()
        }
        logits = {
            f"_sum_{code}": total(
                f"{literal(weights[code])} * _{term}"
                for term, weights in self.weights.items()
            )
            for code in range(len(CLASSES))
        }
        # Subtract the largest logit so that a sensor spike cannot overflow the exponential.
        exp_logits = {
            f"_odds{name}": f"exp({name} - greatest({', '.join(logits)}))"
            for name in logits
        }
        probabilities = {
            name: f"{exp_logit} / {total(exp_logits)}"
            for name, exp_logit in zip(PROBABILITIES, exp_logits)
        }
        patients_df = patients_df.drop(*PROBABILITIES)
        for exprs in (inputs, logits, exp_logits):
            patients_df = with_columns(patients_df, **exprs)
        # The generator blocks predicate pushdown, which would copy every intermediate expression into a later filter.
        return patients_df.selectExpr(
            f"* EXCEPT ({', '.join([*inputs, *logits, *exp_logits])})",
            inline([probabilities]),
        )


def assess(patients_df: DataFrame, scorer: Scorer, decimals: int = 6) -> DataFrame:
    """Score patients, assign a class from the unrounded probabilities, then round the scores for output."""
    return round_scores(with_decision(scorer.score(patients_df)), decimals)
