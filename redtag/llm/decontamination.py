"""Detect benchmark contamination in documents using a prefix-filtered set join.

The first pass counts the corpus frequency of each benchmark shingle. The second joins document shingles with
only the rarest shingles of each window, prunes by length and position, and verifies the remaining candidates
word by word. The benchmark is broadcast in blocks sized to the broadcast limit, so no text is shuffled as long
as it fits in one block.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redtag.llm.arrays import HashIndex
from redtag.llm.rows import join_on_row_key, row_key, with_fields
from redtag.llm.window_index import OverlapConfig, WindowIndex
from redtag.llm.words import TokenizedTexts
from redtag.llm.workers import (
    Batches,
    map_text_chunks,
    map_batches,
    chunk_texts,
    utf8_text,
)
from redtag.operators.frames import union_all
from redtag.session import max_broadcast_bytes
from redtag.sources.storage import checkpoint_to_shared_dir

_CONTAMINATION_SCHEMA = "struct<n_words: long, hit_spans: array<struct<start: int, end: int>>, item_ids: array<string>>"
_INDEX_BYTES_PER_TEXT_BYTE = 16


def _split_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    """Hash-partition the items into enough blocks to keep each index within the broadcast limit."""
    items = benchmark.select(
        F.col("item_id").cast("string"), utf8_text().alias("text")
    ).distinct()
    n_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 1
    n_blocks = math.ceil(
        n_bytes
        * _INDEX_BYTES_PER_TEXT_BYTE
        / max(1, max_broadcast_bytes(benchmark.sparkSession))
    )
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        for block in range(n_blocks)
    ]


def _count_corpus_shingles(
    docs: DataFrame, shingles: np.ndarray, widths: set[int]
) -> np.ndarray:
    """Count each shingle's occurrences in the corpus. Each task emits one partial count per matched shingle."""
    index_bc = docs.sparkSession.sparkContext.broadcast(HashIndex(shingles))
    n_shingles = len(shingles)

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(n_shingles, np.int64)
        for words in (
            TokenizedTexts(chunk)
            for batch in batches
            for chunk in chunk_texts(batch["text"])
        ):
            for width in widths:
                np.add.at(counts, index_bc.value.join(words.shingles(width))[1], 1)
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = map_batches(
        docs.select(utf8_text().alias("text")), count_partition, "shingle long, n long"
    )
    totals = partial_counts.groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_shingles, int)
    index_bc.unpersist()
    counts[totals["shingle"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _match_benchmark_block(
    docs: DataFrame, block: DataFrame, config: OverlapConfig
) -> Column:
    """Return a struct column with each document's matches against one block of benchmark items."""
    items = block.toArrow()
    index = WindowIndex(items["item_id"].to_pylist(), items["text"].to_pylist(), config)
    index.order_by_rarity(_count_corpus_shingles(docs, index.shingles(), index.widths))
    index_bc = docs.sparkSession.sparkContext.broadcast(index)
    return map_text_chunks(
        docs.sparkSession,
        lambda texts: index_bc.value.search(texts),
        _CONTAMINATION_SCHEMA,
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``item_ids`` by matching against a benchmark of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. ``hit_spans``
    cover exactly the words inside any matched window, from ``start`` to ``end`` (exclusive), and may overlap.
    ``item_ids`` are the sorted, distinct ids of the matched items, as strings. A null or empty document or
    item has no words and matches nothing. An item with a null id still produces spans but is not listed.
    """
    blocks = _split_benchmark(benchmark)
    match_cols = (_match_benchmark_block(docs, block, config) for block in blocks)
    if len(blocks) == 1:
        return with_fields(docs, next(match_cols))
    block_results = (
        docs.select(row_key(), col.alias("found")).select("row_key", "found.*")
        for col in match_cols
    )
    # Keep all rows for the first block so every document has a word count; for the rest, checkpoint only matches.
    checkpointed = (
        checkpoint_to_shared_dir(df.filter("size(hit_spans) > 0") if i else df)
        for i, df in enumerate(block_results)
    )
    merged_cols = (
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c)
        for c in ("hit_spans", "item_ids")
    )
    return join_on_row_key(
        docs,
        union_all(checkpointed)
        .groupBy("row_key")
        .agg(F.max("n_words").alias("n_words"), *merged_cols),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows that match any benchmark window and return the rest unchanged."""
    wrapped = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )
    clean = find_contamination(wrapped, benchmark, config).filter("size(hit_spans) = 0")
    return clean.select(
        *(
            F.col(name) if name == "text" else clean.others[name].alias(name)
            for name in docs.columns
        )
    )
