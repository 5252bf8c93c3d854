"""Near-duplicate document detection using SimHash fingerprints.

Fingerprints are deduplicated before comparison, so a large group of exact duplicates costs no more to compare
than a single document. The distinct fingerprints are then matched using pigeonring filtering.
"""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from redtag.functions.sql import quoted
from redtag.llm.intermediates import checkpoint_compacted
from redtag.llm.pigeonring import TILE_ROWS, RingConfig, find_near_duplicate_components
from redtag.llm.rows import row_key, unused_column_name
from redtag.llm.workers import map_text_chunks
from redtag.sources.storage import checkpoint_to_shared_dir


@dataclass(frozen=True)
class SimHash:
    """SimHash configuration. Fingerprints within Hamming distance ``max_distance`` are near-duplicates.

    ``key_segments`` and ``tile_rows`` only affect performance. Three key segments give 35 buckets per fingerprint
    with 27-bit keys. Above roughly ten billion documents, use four, which give 70 buckets with 32-bit keys.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    key_segments: int = 3
    tile_rows: int = TILE_ROWS

    def fingerprint(self, text: bytes) -> int:
        """Compute the signed 64-bit fingerprint as the bitwise strict majority of the shingles' XXH64 hashes.

        The text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts. A text
        shorter than ``shingle_words`` forms a single shingle, and a text with no words has fingerprint 0.
        """
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(self.seed)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _fingerprints_and_representatives(
    docs: DataFrame, config: SimHash
) -> tuple[DataFrame, DataFrame]:
    """Return (``row_key``, ``fingerprint``) per row and (``fingerprint``, ``keeper``) per distinct fingerprint.

    ``keeper`` identifies the group's representative: its smallest row key, with null ids ordered last.
    """
    fingerprint = map_text_chunks(
        docs.sparkSession, lambda texts: list(map(config.fingerprint, texts)), "long"
    )
    fingerprints = checkpoint_to_shared_dir(
        docs.select(row_key(), fingerprint.alias("fingerprint"))
    )
    sort_key = F.struct(F.col("row_key.doc_id").isNull().alias("has_no_id"), "row_key")
    deduped = checkpoint_compacted(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first_equal"))
    )

    ring_config = RingConfig(
        config.max_distance, config.max_distance + config.key_segments
    )
    components = find_near_duplicate_components(
        deduped.select("fingerprint"), ring_config, config.tile_rows
    )
    # Checkpoint both so that the joins read from plain shuffles and Spark can split skewed partitions.
    with_roots = checkpoint_compacted(
        deduped.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint")
    )
    min_keys = checkpoint_compacted(
        with_roots.groupBy("root").agg(F.min("first_equal").alias("first_near"))
    )
    matched = with_roots.join(min_keys, "root").select("fingerprint", "first_near")
    representatives = deduped.join(matched, "fingerprint", "left").select(
        "fingerprint", F.coalesce("first_near", "first_equal").row_key.alias("keeper")
    )
    return fingerprints, checkpoint_compacted(representatives)


def near_duplicate_groups(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, dropping other columns.

    ``component_id`` is the smallest id in the row's connected component, including its own. Null and empty
    texts have fingerprint 0, which is matched like any other. Duplicate rows get identical results. Rows with
    a null id still connect other rows, and a component with only null ids has a null ``component_id``.
    """
    fingerprints, representatives = _fingerprints_and_representatives(docs, config)
    component_id = F.col("keeper.doc_id").alias("component_id")
    return fingerprints.join(representatives, "fingerprint").select(
        "row_key.doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Keep only the row with the smallest id in each of the ``near_duplicate_groups``, unchanged.

    Null ids sort last. Ties are broken by row contents, independently of input order.
    """
    _, representatives = _fingerprints_and_representatives(docs, config)
    key = unused_column_name(docs)
    keyed = docs.withColumn(key, row_key())
    rank_col = unused_column_name(keyed)
    tiebreaker = F.to_json(
        F.struct(*(quoted(name) for name in docs.columns if name != "text"))
    )
    ranked = keyed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key).orderBy(tiebreaker))
    )
    # Filter before the join so that each task shuffles only one row per key and the join reuses that shuffle.
    # Avoid a semi join: Spark would push it below the window and lose this optimization.
    deduped = ranked.filter(F.col(rank_col) == 1)
    return deduped.join(
        representatives.select(F.col("keeper").alias(key)).distinct(), key
    ).drop(key, rank_col)
