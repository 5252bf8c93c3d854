"""Median imputation and standardisation of numeric features.

MLlib's ``Imputer`` approximates the median and its ``StandardScaler`` divides by n - 1. This module uses the
exact median and the population standard deviation.
"""

from dataclasses import dataclass
from math import sqrt
from typing import NamedTuple

from pyspark.sql import DataFrame

from redtag.functions.sql import literal
from redtag.functions.values import finite
from redtag.operators.distributions import summarise
from redtag.operators.frames import unpivot_numeric_columns
from redtag.schema import NUMERIC_FEATURES


class FeatureStats(NamedTuple):
    """A feature's imputation value, and its mean and standard deviation after imputation."""

    median: float
    mean: float
    scale: float


@dataclass(frozen=True)
class NumericScaling:
    """Fitted statistics for each numeric feature with at least one value in the training data."""

    figures: dict[str, FeatureStats]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "NumericScaling":
        """Fit in one scan, deriving post-imputation moments from the observed moments and the missing value count."""
        summary_df = summarise(
            unpivot_numeric_columns(train_df, NUMERIC_FEATURES),
            ["slot"],
            {"median": 0.5},
        )
        stats = {}
        for row in sorted(
            summary_df.filter("n_values > 0").collect(), key=lambda row: row.slot
        ):
            missing_rate = 1 - row.n_values / row.n_rows
            offset = row.median - row.mean_value
            variance = (
                row.squared_error / row.n_rows
                + missing_rate * (1 - missing_rate) * offset * offset
            )
            stats[NUMERIC_FEATURES[row.slot]] = FeatureStats(
                row.median,
                row.mean_value + missing_rate * offset,
                sqrt(variance) or 1.0,
            )
        return cls(stats)

    def filled(self, feature: str) -> str:
        """Return SQL that imputes missing values with the median; they stay null if training had no values."""
        stats = self.figures.get(feature)
        return (
            f"coalesce({finite(feature)}, {literal(stats.median if stats else None)})"
        )

    def scaled(self, feature: str) -> str:
        """Return SQL that imputes and standardises the feature; it evaluates to null if training had no values."""
        stats = self.figures.get(feature)
        if stats is None:
            return "double(NULL)"
        return (
            f"({self.filled(feature)} - {literal(stats.mean)}) / {literal(stats.scale)}"
        )
