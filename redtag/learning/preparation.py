"""Assemble the 38 features into one sparse vector, using statistics fitted on training data only."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redtag.functions.sql import array, literal, struct, map_lookup
from redtag.learning.categories import (
    CATEGORY_INDEX_SCHEMA,
    Categories,
    category_name,
    one_hot_index_column,
)
from redtag.learning.numeric import FeatureStats, NumericScaling
from redtag.learning.text import TextWeights
from redtag.operators.frames import local_table, project
from redtag.schema import CATEGORICAL_FEATURES
from redtag.session import run_concurrently
from redtag.sources.documents import read_json, write_json

FEATURES_COLUMN = "features"

_EMPTY_TEXT_WEIGHTS = TextWeights([], [], [])


def vector_size_metadata(size: int) -> dict:
    """Return column metadata declaring a vector's size, so MLlib does not have to infer it from the data."""
    return {"ml_attr": {"num_attrs": size}}


def with_paired_categories(df: DataFrame, blocks: Sequence[int]) -> DataFrame:
    """Pack each feature's categories two per slot, encoded as 1 and -1. ``blocks`` is ``Preparation.blocks``.

    Paired categories are mutually exclusive, so the shared slot's two thresholds split rows exactly as the two
    one-hot slots do. A tree that evaluates every slot gets the same candidate splits from half as many slots.
    """
    n_numeric, *widths, n_terms = blocks
    exprs = [f"slice(_slots, 1, {n_numeric})"]
    start = n_numeric + 1
    for width in widths:
        half = width - width // 2
        halves = f"slice(_slots, {start}, {half}), slice(_slots, {start + half}, {width // 2})"
        exprs.append(f"zip_with({halves}, (one, other) -> one - coalesce(other, 0D))")
        start += width
    paired = array_to_vector(
        F.expr(f"concat({', '.join(exprs)}, slice(_slots, {start}, {n_terms}))")
    )
    paired_df = (
        df.withColumn("_slots", vector_to_array(FEATURES_COLUMN))
        .withColumn(FEATURES_COLUMN, paired)
        .drop("_slots")
    )
    return paired_df.withMetadata(
        FEATURES_COLUMN,
        vector_size_metadata(sum(blocks) - sum(width // 2 for width in widths)),
    )


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing that outputs standardised numeric features, one-hot categories and note terms, in order."""

    numeric: NumericScaling
    categories: Categories
    text: TextWeights

    @classmethod
    def fit(
        cls, train_df: DataFrame, stop_words: Sequence[str] | None
    ) -> "Preparation":
        """Fit the numeric, categorical and text stages concurrently. Notes are skipped if ``stop_words`` is None."""
        return cls(
            *run_concurrently(
                train_df.sparkSession,
                lambda: NumericScaling.fit(train_df),
                lambda: Categories.fit(train_df),
                lambda: (
                    _EMPTY_TEXT_WEIGHTS
                    if stop_words is None
                    else TextWeights.fit(train_df, stop_words)
                ),
            )
        )

    @property
    def blocks(self) -> list[int]:
        """The sizes of the vector's blocks: numeric features, each categorical feature, then text terms."""
        return [
            len(self.numeric.figures),
            *self.categories.widths.values(),
            len(self.text.terms),
        ]

    @property
    def width(self) -> int:
        """The size of the feature vector."""
        return sum(self.blocks)

    def transform(self, patients_df: DataFrame) -> DataFrame:
        """Add the ``features`` vector to a batch or streaming DataFrame, leaving the input columns unchanged."""
        if not self.width:
            return patients_df.withColumn(
                FEATURES_COLUMN,
                array_to_vector(F.expr("cast(array() AS array<double>)")),
            )
        backup_cols = {f"_filed_{name}": name for name in CATEGORICAL_FEATURES}
        df = self.categories.encode(project(patients_df, "*", **backup_cols))
        input_cols = []
        if self.numeric.figures:
            scaled = array_to_vector(
                F.expr(array(map(self.numeric.scaled, self.numeric.figures)))
            )
            df = df.select(
                "*",
                scaled.alias(
                    "_numbers", metadata=vector_size_metadata(len(self.numeric.figures))
                ),
            )
            input_cols.append("_numbers")
        if self.categories.widths:
            df, one_hot_cols = self._one_hot(df)
            input_cols += one_hot_cols
        if self.text.terms:
            df = self.text.weigh(df, "_terms").withMetadata(
                "_terms", vector_size_metadata(len(self.text.terms))
            )
            input_cols.append("_terms")
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol=FEATURES_COLUMN
        ).transform(df)
        temp_cols = set(assembled_df.columns) - {
            *patients_df.columns,
            *backup_cols,
            FEATURES_COLUMN,
        }
        restored_df = assembled_df.drop(
            *temp_cols, *CATEGORICAL_FEATURES
        ).withColumnsRenamed(backup_cols)
        return restored_df.withMetadata(
            FEATURES_COLUMN, vector_size_metadata(self.width)
        )

    def _one_hot(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        # Unseen categories map to an extra index that the encoder drops, so they encode as all zeros.
        index_cols = [
            F.expr(f"coalesce({one_hot_index_column(name)}, {width})").alias(
                f"_position_{name}",
                metadata={"ml_attr": {"type": "nominal", "num_vals": width + 1}},
            )
            for name, width in self.categories.widths.items()
        ]
        indexed_df = df.select("*", *index_cols)
        output_cols = [f"_one_hot_{name}" for name in self.categories.widths]
        encoder = OneHotEncoder(
            inputCols=indexed_df.columns[-len(output_cols) :],
            outputCols=output_cols,
            dropLast=True,
        )
        return encoder.fit(indexed_df).transform(indexed_df), output_cols

    def slots(self) -> DataFrame:
        """Return one row per vector ``slot``, with its ``block`` (num, cat or text) and feature ``name``."""
        category_index_df = self.categories.positions
        widths = self.categories.widths
        text_offset = self.width - len(self.text.terms)
        num_text_df = local_table(
            category_index_df.sparkSession,
            [(slot, "num", name) for slot, name in enumerate(self.numeric.figures)]
            + [
                (slot, "text", term)
                for slot, term in enumerate(self.text.terms, text_offset)
            ],
            "slot int, block string, name string",
        )
        if not widths:
            return num_text_df
        offsets = dict(
            zip(widths, accumulate(widths.values(), initial=len(self.numeric.figures)))
        )
        slot = f"{map_lookup('feature', offsets)} + hot_index"
        return num_text_df.unionByName(
            project(category_index_df, slot=slot, block="'cat'", name="category_name")
        )

    def named_values(
        self, patients_df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Return feature values in long format: one row per numeric feature, known category and term in the note."""

        def make_entry(name: str, value: str) -> str:
            return struct({"feature_name": name, "feature_value": value})

        df = self.categories.encode(patients_df)
        numeric = [
            make_entry(literal(f"num__{name}"), self.numeric.scaled(name))
            for name in self.numeric.figures
        ]
        categorical = [
            make_entry(
                category_name(literal(f"cat__{name}"), name),
                f"if({one_hot_index_column(name)} IS NULL, NULL, 1D)",
            )
            for name in CATEGORICAL_FEATURES
        ]
        entries = array(numeric + categorical)
        if self.text.terms:
            df = self.text.weigh(df, "_terms").withColumn(
                "_terms", vector_to_array("_terms")
            )
            term = make_entry(
                f"{literal([f'text__{term}' for term in self.text.terms])}[i]",
                "nullif(weight, 0D)",
            )
            entries = f"concat({entries}, transform(_terms, (weight, i) -> {term}))"
        return df.selectExpr(*passthrough_cols, f"inline({entries})").filter(
            "feature_value IS NOT NULL"
        )

    def save(self, directory: str) -> None:
        """Write the fitted parameters as JSON and the category index as Parquet to a new directory."""
        category_index_df = self.categories.positions
        category_index_df.write.parquet(f"{directory}/categories")
        params = {
            "numeric": {
                name: stats._asdict() for name, stats in self.numeric.figures.items()
            },
            "categories": {
                name: getattr(self.categories, name)
                for name in ("modes", "widths", "n_bytes")
            },
            "text": asdict(self.text),
        }
        write_json(
            category_index_df.sparkSession, f"{directory}/preparation.json", params
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Preparation":
        """Load the preprocessing state written by ``save``; the training table is not needed."""
        params = read_json(spark, f"{directory}/preparation.json")
        category_index_df = spark.read.schema(CATEGORY_INDEX_SCHEMA).parquet(
            f"{directory}/categories"
        )
        return cls(
            NumericScaling(
                {
                    name: FeatureStats(**stats)
                    for name, stats in params["numeric"].items()
                }
            ),
            Categories(**params["categories"], positions=category_index_df),
            TextWeights(**params["text"]),
        )
