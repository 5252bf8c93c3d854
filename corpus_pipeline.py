"""Corpus preprocessing pipeline: quality filtering, line and document deduplication, decontamination, tokenization.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns,
including any extra ones, and every stage returns an empty DataFrame for empty input.

When run as a script, the ``run`` command executes the pipeline, and each operator's report has its own command.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redtag.llm import commands
from redtag.llm.decontamination import drop_contaminated
from redtag.llm.line_dedup import drop_repeated_lines
from redtag.llm.quality_rules import drop_rejected
from redtag.llm.queries import encode_with_digests
from redtag.llm.rows import unused_column_name
from redtag.llm.simhash import drop_near_duplicates
from redtag.llm.tables import read_corpus_table
from redtag.sources.storage import resolve_output_dir, publish_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_rejected(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated across documents and update ``n_chars``. Rows are kept even if their text becomes empty."""
    dropped_column = unused_column_name(docs)
    n_chars = F.when(F.size(dropped_column) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        drop_repeated_lines(docs, dropped_column=dropped_column)
        .withColumn("n_chars", n_chars)
        .drop(dropped_column)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, exact duplicates and near-duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with digests of the ids and the decoded text. Null text yields no tokens."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on a data directory's ``documents`` table, publishing each stage's output as Parquet."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    sys.exit(commands.main(further_jobs=[run]))
