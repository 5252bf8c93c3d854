"""Helpers for building small test corpora. All texts, identifiers and insults in this package are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redtag.operators.frames import local_table

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "_working",
    "_WORKING_",
    "row_key",
    "key",
    "hashes",
    "fingerprint",
    "label",
    "score",
    "n_words",
    "stratum",
    "others",
    "dropped_lines",
    "hit_spans",
    "token_ids",
    "spans",
    "hits",
    "kept",
    "odd.name",
)
SYLLABLES = ("ba", "ke", "li", "mun", "por", "su", "ta", "vé")


def prose(seed: int, n_words: int) -> str:
    """Generate a text of ``n_words`` random pseudo-words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long texts, null IDs, a duplicate row and an ID with two texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, prose(903, 120_000)),
        (None, prose(904, 80)),
        (None, None),
        (905, prose(905, 80)),
        (905, prose(905, 80)),
        (906, prose(906, 80)),
        (906, prose(907, 80)),
        (-7, "Ünï cödé 😀 İSTANBUL\x00   中文"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a ``documents`` DataFrame from ``(doc_id, text[, source])`` tuples, with ``lang`` set to null."""
    full_rows = [
        (
            row[0],
            row[1],
            None,
            row[2] if len(row) > 2 else None,
            row[1] and len(row[1]) or None,
        )
        for row in rows
    ]
    df = local_table(
        spark,
        full_rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    return df.coalesce(n_partitions)


def labels(spark: SparkSession, label_col: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a ``labels`` DataFrame with a single label column."""
    return local_table(spark, rows, f"doc_id long, {label_col} int")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset, converting arrays to tuples."""
    selected_df = df.select(*columns) if columns else df
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row)
        for row in selected_df.collect()
    )


def read_document_texts(data_dir: str) -> list[tuple[int, str]]:
    """Return ``(doc_id, text)`` for every document in ``data_dir``."""
    table = pq.read_table(Path(data_dir, "documents.parquet"))
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(query).to_arrow_table()
