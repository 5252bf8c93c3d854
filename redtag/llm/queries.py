"""One job per operator, each reading full tables from a data directory and returning a per-row report.

Reports contain digests instead of large outputs such as texts and token ids, so that runs can be compared.
"""

import hashlib
from collections.abc import Iterable
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redtag.llm import (
    cotraining,
    decontamination,
    licenses,
    line_dedup,
    pii,
    quality_rules,
    simhash,
)
from redtag.llm.bpe import Tokenizer
from redtag.llm.labels import is_held_out
from redtag.llm.tables import read_corpus_table
from redtag.llm.toxicity import ToxicityModel
from redtag.llm.vocabulary import Vocabulary
from redtag.llm.warc import Archive
from redtag.llm.workers import make_arrow_udf
from redtag.sources.storage import resolve_output_dir

__all__ = [
    "token_round_trip",
    "repeated_lines",
    "archive_round_trip",
    "near_duplicates",
    "quality_verdicts",
    "personal_data",
    "benchmark_leaks",
    "license_notices",
    "quality_scores",
    "toxicity_scores",
]


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _prediction_columns() -> dict[str, Column]:
    return {"held_out": is_held_out(), "predicted": (F.col("score") >= 0.5).cast("int")}


def _sha256(buffers: Iterable) -> pa.Array:
    return pa.array(
        [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
    )


def _build_token_report(round_trips: pa.StructArray, keep_ids: bool) -> pa.StructArray:
    token_ids, decoded = round_trips.flatten()
    ids = token_ids.values.to_numpy().astype("<u4")
    fields = {
        "n_tokens": token_ids.value_lengths().cast(pa.int64()),
        "ids_sha256": _sha256(
            ids[start:end] for start, end in pairwise(token_ids.offsets.to_pylist())
        ),
        "decoded_sha256": _sha256(text.as_buffer() for text in decoded),
    }
    if keep_ids:
        fields["token_ids"] = token_ids
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def encode_with_digests(
    docs: DataFrame, tokenizer_path: str | None = None, keep_ids: bool = True
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text.

    The decoded text stays on the Python worker. ``token_ids`` is returned only if ``keep_ids`` is set.
    """
    spark = docs.sparkSession
    fields = "n_tokens: long, ids_sha256: string, decoded_sha256: string"
    if keep_ids:
        fields += ", token_ids: array<int>"
    report_udf = make_arrow_udf(
        spark, partial(_build_token_report, keep_ids=keep_ids), f"struct<{fields}>"
    )
    round_trip = Tokenizer(spark, Vocabulary.load(tokenizer_path)).round_trip()
    return docs.select("doc_id", report_udf(round_trip).alias("report")).select(
        "doc_id", "report.*"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    return encode_with_digests(_texts(spark, data_dir), tokenizer_path, keep_ids=False)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping them only in the one with the highest id."""
    text = F.coalesce("text", F.lit(""))
    n_dropped = F.size("dropped_lines").cast("long")
    with_line_counts = _texts(spark, data_dir).withColumn(
        "n_lines", F.size(F.split(text, "\n")).cast("long")
    )
    deduped = line_dedup.drop_repeated_lines(with_line_counts)
    return deduped.select(
        "doc_id",
        "n_lines",
        n_dropped.alias("n_dropped"),
        F.sha2(text, 256).alias("kept_sha256"),
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC bundles with deduplicated payloads, then read every record back."""
    pages = read_corpus_table(spark, data_dir, "pages")
    records = Archive.write(
        pages, f"{resolve_output_dir(spark, output_dir)}/archive"
    ).read()
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints within Hamming distance 4."""
    groups = simhash.near_duplicate_groups(_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against quality rules with thresholds calibrated per source from the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return quality_rules.evaluate_quality(docs, labels).select(
        "doc_id", *metric_cols, "base_failed", "kept", failed_rules
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in every document: email and network addresses, and card, account, phone and identity numbers."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    high_confidence_kinds = [
        recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS
    ]
    return pii.find_pii(_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every word 10-gram that a document shares with a benchmark item."""
    contamination = decontamination.find_contamination(
        _texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    hit_positions = F.flatten(
        F.transform("hit_spans", lambda span: F.sequence(span.start, span.end - 1))
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size(F.array_distinct(hit_positions)).cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document and report their most restrictive category."""
    matches = F.col("license_matches")
    spans = F.transform(
        matches,
        lambda match: F.concat_ws(":", match.license_id, match.start, match.end),
    )
    return licenses.find_licenses(_texts(spark, data_dir)).select(
        "doc_id",
        F.size(matches).cast("long").alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct(matches.license_id)), ",").alias(
            "licenses"
        ),
        licenses.strictest_category(matches).alias("category"),
        F.array_max(matches.containment).alias("containment"),
        F.array_join(spans, ",").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with co-trained content and page metadata classifiers."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = cotraining.score_quality(docs, labels).withColumns(
        {"kept": F.col("score") >= 0.5, **_prediction_columns()}
    )
    return scores.select(
        "doc_id",
        "kept",
        "score",
        "predicted",
        "content_score",
        "metadata_score",
        "held_out",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity by fuzzy matching against a lexicon learned from the labels."""
    docs = _texts(spark, data_dir)
    scored = (
        ToxicityModel()
        .fit(docs, read_corpus_table(spark, data_dir, "labels"))
        .score(docs)
    )
    terms = F.array_join(F.sort_array(F.array_distinct("hits.term")), ",")
    report = scored.withColumns(
        {**_prediction_columns(), "n_hits": F.size("hits").cast("long"), "terms": terms}
    )
    return report.select("doc_id", "held_out", "score", "predicted", "n_hits", "terms")
