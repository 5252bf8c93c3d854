"""Mode imputation and one-hot indexing for categorical features.

Chief complaints are close to free text, so their cardinality grows with the data. The category index is
therefore kept as a DataFrame and joined, using a broadcast join only when its measured size is small.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from redtag.functions.sql import literal, map_lookup
from redtag.operators.frames import aggregate, with_columns, project
from redtag.operators.joins import Lookup
from redtag.operators.ordering import with_row_number
from redtag.operators.profiling import value_counts
from redtag.schema import CATEGORICAL_FEATURES
from redtag.session import max_broadcast_bytes
from redtag.sources.storage import checkpoint_to_shared_dir

CATEGORY_INDEX_SCHEMA = (
    "category_name string, feature string, hot_index int, share double"
)

# Bytes per entry in the category index, excluding the category string.
_ENTRY_OVERHEAD = 64


def one_hot_index_column(feature: str) -> str:
    """Return the name of the one-hot index column that ``Categories.encode`` adds for a feature."""
    return f"{feature}_hot_index"


def category_name(feature_expr: str, category_expr: str) -> str:
    """Return a SQL expression that builds a one-hot column name, such as ``gender_F``."""
    return f"concat({feature_expr}, '_', {category_expr})"


def _collect_feature_stats(counts_df: DataFrame) -> list[Row]:
    rows = aggregate(
        counts_df,
        ["column_name"],
        mode="min(named_struct('rarity', -n_rows, 'category', category)).category",
        width="count(*)",
        n_rows="sum(n_rows)",
        n_bytes=f"sum(octet_length(category) + {_ENTRY_OVERHEAD})",
    ).collect()
    return sorted(rows, key=lambda row: CATEGORICAL_FEATURES.index(row.column_name))


def fit_modes(train_df: DataFrame) -> dict[str, str]:
    """Return the mode of each feature that has values, breaking ties by the smallest value."""
    return {
        row.column_name: row.mode
        for row in _collect_feature_stats(value_counts(train_df, CATEGORICAL_FEATURES))
    }


@dataclass(frozen=True)
class Categories:
    """The mode, cardinality, index size in bytes and one-hot indices of each feature that has training values."""

    modes: dict[str, str]
    widths: dict[str, int]
    n_bytes: dict[str, int]
    positions: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Categories":
        """Fit all six features in one scan, assigning an index to every category."""
        counts_df = checkpoint_to_shared_dir(
            value_counts(train_df, CATEGORICAL_FEATURES)
        )
        feature_stats = _collect_feature_stats(counts_df)
        modes, cardinalities, n_bytes, n_rows = (
            {row.column_name: row[stat] for row in feature_stats}
            for stat in ("mode", "width", "n_bytes", "n_rows")
        )
        # Missing values are imputed with the mode, so in the worst case every incoming row has that value.
        share_expr = f"if(category = {map_lookup('column_name', modes)}, 1D, n_rows / {map_lookup('column_name', n_rows)})"
        index_df = project(
            with_row_number(
                counts_df,
                ["category"],
                ["column_name"],
                largest_group=max(cardinalities.values(), default=0),
            ),
            category_name=category_name("column_name", "category"),
            feature="column_name",
            hot_index="int(place - 1)",
            share=share_expr if feature_stats else "1D",
        )
        return cls(modes, cardinalities, n_bytes, checkpoint_to_shared_dir(index_df))

    def encode(self, patients_df: DataFrame) -> DataFrame:
        """Impute the six features and add each one's one-hot index, which is null for unseen categories."""
        max_bytes_per_feature = max_broadcast_bytes(patients_df.sparkSession) // len(
            CATEGORICAL_FEATURES
        )
        small_features = [
            name
            for name in CATEGORICAL_FEATURES
            if self.n_bytes.get(name, 0) <= max_bytes_per_feature
        ]
        # Join all small features against the same DataFrame so that Spark reuses a single broadcast.
        shared_df = self.positions.filter(F.col("feature").isin(small_features))
        patients_df = patients_df.fillna(self.modes)
        for feature in CATEGORICAL_FEATURES:
            index_df = (
                shared_df
                if feature in small_features
                else self.positions.filter(f"feature = {literal(feature)}")
            )
            lookup_df = project(
                index_df,
                "category_name",
                **{one_hot_index_column(feature): "hot_index"},
            )
            keyed_df = with_columns(
                patients_df, category_name=category_name(literal(feature), feature)
            )
            lookup = Lookup(
                lookup_df,
                fits_broadcast=feature in small_features,
                expected_shares=index_df,
            )
            patients_df = lookup.attach_to(keyed_df, ["category_name"])
        return patients_df.drop("category_name")
