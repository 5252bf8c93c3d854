"""Two disjoint feature views of a document for co-training: text content and page metadata."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redtag.llm.arrays import as_lists
from redtag.llm.rows import let
from redtag.llm.words import TokenizedTexts
from redtag.llm.workers import map_text_chunks

WORD_BUCKETS = 128
METADATA_BUCKETS = 96

_CHARACTER_GROUPS = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>",
    "()[]{}=_/\\",
    "'\"-",
)
_IN_GROUP = np.array(
    [[chr(byte) in group for group in _CHARACTER_GROUPS] for byte in range(256)],
    np.float32,
)
_SHORT_TEXT_WORDS = np.array([3, 10, 30, 100])


def _count_distinct(hashes: np.ndarray) -> int:
    return np.count_nonzero(np.diff(np.sort(hashes))) + bool(len(hashes))


def _content_features(texts: list[bytes]) -> pa.ListArray:
    """Compute hashed word and character class frequencies, lexical diversity and length features.

    Frequencies are square-root scaled so that common features do not dominate rare ones.
    """
    words = TokenizedTexts(texts)
    trigrams = words.shingles(3)
    buckets = (words.hashes % WORD_BUCKETS).astype(np.uint8)
    spans = list(zip(words.offsets.tolist(), words.offsets[1:].tolist()))
    word_counts = np.array(
        [np.bincount(buckets[a:b], minlength=WORD_BUCKETS) for a, b in spans]
    )
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    distinct_counts = np.array(
        [
            (
                _count_distinct(words.hashes[a:b]),
                _count_distinct(trigrams[a : max(a, b - 2)]),
            )
            for a, b in spans
        ]
    )
    n_words = np.maximum(1, word_counts.sum(axis=1, keepdims=True))
    n_bytes = np.maximum(1, byte_counts.sum(axis=1, keepdims=True))
    features = np.hstack(
        [
            np.sqrt(word_counts / n_words),
            4 * np.sqrt(byte_counts @ _IN_GROUP / n_bytes),
            distinct_counts / np.maximum(1, n_words - [0, 2]),
            np.log(n_bytes / n_words),
            n_words < _SHORT_TEXT_WORDS,
        ],
        dtype=np.float32,
    )
    return as_lists(np.arange(len(texts) + 1) * features.shape[1], features.ravel())


def _metadata_features() -> Column:
    """Build hashed indicator features for source, language and log-bucketed size, line count and line length."""
    n_chars = F.greatest(F.col("n_chars"), F.lit(0))
    n_lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n"))
    size, lines, line_length = (
        F.floor(F.log2(1 + count)) for count in (n_chars, n_lines, n_chars / n_lines)
    )
    features = {
        "source": F.col("source"),
        "lang": F.col("lang"),
        "size": size,
        "lines": lines,
        "line": line_length,
    }
    buckets = F.array(
        *(
            F.pmod(F.hash(F.lit(name), value), F.lit(METADATA_BUCKETS))
            for name, value in features.items()
        )
    )
    all_buckets = F.sequence(F.lit(0), F.lit(METADATA_BUCKETS - 1))
    return let(
        buckets,
        lambda active: F.transform(
            all_buckets, lambda bucket: F.array_contains(active, bucket).cast("float")
        ),
    )


def build_quality_views(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` with the ``content`` and ``metadata`` feature arrays.

    Reads ``text``, ``source``, ``lang`` and ``n_chars``. A null text is treated as empty, a null size as 0,
    and a null source or language as its own category.
    """
    content = map_text_chunks(docs.sparkSession, _content_features, "array<float>")
    return docs.select(
        "doc_id", content.alias("content"), _metadata_features().alias("metadata")
    )
