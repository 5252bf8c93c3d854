"""Deduplicate lines across documents, such as menus, footers and copied paragraphs.

Line hashes are prefiltered with two Bloom filters, so only candidate duplicates are shuffled. Candidates are
then compared by text, so a false positive adds a little work but never removes a line.
"""

from collections.abc import Callable
from functools import partial
from itertools import compress
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from redtag.llm.arrays import as_lists, lengths_to_offsets
from redtag.llm.bloom import RepeatFilter
from redtag.llm.intermediates import checkpoint_compacted
from redtag.llm.rows import join_on_row_key, let, row_key
from redtag.llm.workers import map_text_chunks
from redtag.session import max_broadcast_bytes
from redtag.sources.storage import checkpoint_to_shared_dir

_KEYED_LINES_SCHEMA = "array<struct<key: binary, line_numbers: array<int>>>"
_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def _group_lines_by_key(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    lines: dict[bytes, list[int]] = {}
    for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
        # A UTF-8 character is at most four bytes, so long keys can skip decoding.
        if len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars:
            lines.setdefault(key, []).append(line_number)
    return lines


def _hash_keys(keyed_lines: list[dict[bytes, list[int]]]) -> np.ndarray:
    return np.fromiter(
        (xxh3_64_intdigest(key) for lines in keyed_lines for key in lines), np.uint64
    ).view(np.int64)


def _hash_line_keys(texts: list[bytes], min_chars: int) -> pa.ListArray:
    keyed_lines = [_group_lines_by_key(text, min_chars) for text in texts]
    return as_lists(lengths_to_offsets(map(len, keyed_lines)), _hash_keys(keyed_lines))


def _extract_all_keys(texts: list[bytes], min_chars: int) -> list:
    return [list(_group_lines_by_key(text, min_chars).items()) for text in texts]


def _extract_candidate_keys(
    texts: list[bytes], min_chars: int, is_suspect: Callable[[np.ndarray], np.ndarray]
) -> list:
    keyed_lines = [_group_lines_by_key(text, min_chars) for text in texts]
    candidate_masks = np.split(
        is_suspect(_hash_keys(keyed_lines)),
        lengths_to_offsets(map(len, keyed_lines))[1:-1],
    )
    return [
        list(compress(lines.items(), mask))
        for lines, mask in zip(keyed_lines, candidate_masks)
    ]


def find_duplicate_candidates(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return ``row_key``, ``key`` and ``line_numbers`` for each line key that may also occur in another row.

    If the Bloom filter fits the broadcast limit, it is applied while scanning the texts. Otherwise it is joined
    with the hashes, and the matching keys are then looked up in their documents.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    hashes = map_text_chunks(
        spark, partial(_hash_line_keys, min_chars=min_chars), "array<long>"
    )
    hashed = checkpoint_to_shared_dir(texts.select(row_key(), hashes.alias("hashes")))
    repeat_filter = RepeatFilter.of(hashed)
    if repeat_filter.n_bytes <= max_broadcast_bytes(spark):
        extract_candidates = partial(
            _extract_candidate_keys,
            min_chars=min_chars,
            is_suspect=repeat_filter.broadcast(),
        )
        return texts.select(
            row_key(),
            F.inline(map_text_chunks(spark, extract_candidates, _KEYED_LINES_SCHEMA)),
        )

    candidates = repeat_filter.suspects(
        hashed.select("row_key", F.posexplode("hashes").alias("place", "hash"))
    )
    candidate_docs = join_on_row_key(
        texts,
        candidates.groupBy("row_key").agg(F.collect_set("place").alias("places")),
        "inner",
    )
    keyed_docs = candidate_docs.withColumn(
        "keys",
        map_text_chunks(
            spark, partial(_extract_all_keys, min_chars=min_chars), _KEYED_LINES_SCHEMA
        ),
    )
    return keyed_docs.select(
        row_key(), F.inline(F.transform("places", lambda pos: F.col("keys")[pos]))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
            lambda n: lines[n],
        )

    return F.array_join(let(F.split(text, "\n"), filter_lines), "\n")


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    keep: Literal["smallest", "largest"] = "largest",
    dropped_column: str = "dropped_lines",
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text`` and add their zero-based numbers as ``dropped_column``.

    Text is split on line feeds. Each line's key is the line stripped of leading and trailing ASCII whitespace,
    with ASCII letters lowercased. If a key has at least ``min_chars`` characters and occurs in at least
    ``min_docs`` documents (two or more), all its occurrences are kept in the document with the smallest or
    largest ID, according to ``keep``, and removed from all others.

    Text with no lines to remove is unchanged, including null. Text with every line removed becomes empty. Rows
    with the same ``doc_id`` count as one document. So do all rows with a null ID, which never keep a duplicate line.
    """
    if min_docs < 2:
        raise ValueError("A line must be in at least two documents to be a repeat.")
    candidates = checkpoint_to_shared_dir(find_duplicate_candidates(docs, min_chars))
    key_doc_pairs = candidates.select("key", "row_key.doc_id").distinct()
    canonical_doc_id = _KEEP_AGGREGATES[keep]("doc_id").alias("keeper")
    doc_counts = key_doc_pairs.groupBy("key").agg(
        F.count("*").alias("n_docs"), canonical_doc_id
    )
    # Checkpoint so that both join inputs are plain shuffles and Spark can split a partition skewed by a hot key.
    duplicate_keys = checkpoint_compacted(
        doc_counts.filter(F.col("n_docs") >= min_docs)
    )
    lines_to_drop = (
        candidates.join(duplicate_keys, "key")
        .filter(~F.col("row_key.doc_id").eqNullSafe(F.col("keeper")))
        .select("row_key", F.explode("line_numbers").alias("line_number"))
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("line_number")).alias(dropped_column))
    )
    text = F.col("text")
    dropped = F.col(dropped_column)
    return join_on_row_key(docs, lines_to_drop).withColumns(
        {
            "text": F.when(dropped.isNull(), text).otherwise(
                _remove_lines(text, dropped)
            ),
            dropped_column: F.coalesce(dropped, F.array().cast("array<int>")),
        }
    )
