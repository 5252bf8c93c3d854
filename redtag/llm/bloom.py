"""A pair of distributed Bloom filters for finding candidate duplicate hashes.

A hash is added to the seen-once filter on first occurrence, and to the seen-twice filter if already present.
Both are split into fixed-size shards, and the shard count scales with the corpus. Instead of shuffling a sparse
copy of every shard, each task sends four-byte fingerprints that determine which bits to set. Only the seen-twice
filter is retained. It uses half a byte per hash, has no false negatives, and has a false positive rate below 1%
unless most hashes are duplicates.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.llm.arrays import as_lists, run_offsets, splitmix64
from redtag.llm.workers import Batches, make_arrow_udf, map_batches

HASHES_PER_SHARD = 1 << 18

_SEEN_ONCE_WORDS = HASHES_PER_SHARD // 4
_SEEN_TWICE_WORDS = HASHES_PER_SHARD // 16
_BITS_PER_HASH = 5


def _assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return (hashes >> 32) % n_shards


def _compute_bit_masks(fingerprints: np.ndarray) -> np.ndarray:
    """Return each fingerprint's bit mask. It fits one 64-bit word, so a membership test is a single lookup or join."""
    mixed = splitmix64(fingerprints.astype(np.uint64))
    bits = [np.uint64(1) << (mixed >> 6 * i & 63) for i in range(_BITS_PER_HASH)]
    return np.bitwise_or.reduce(bits).view(np.int64)


def _locate_bits(hashes: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's global word index in the seen-twice filter and the bit mask to test."""
    fingerprints = hashes.astype(np.uint32)
    return _assign_shards(
        hashes, n_shards
    ) * _SEEN_TWICE_WORDS + fingerprints % _SEEN_TWICE_WORDS, _compute_bit_masks(
        fingerprints
    )


def _route_to_shards(batches: Batches, n_shards: int) -> Batches:
    """Group fingerprints by shard. Each hash is emitted at most twice per batch to avoid skew from hot keys."""
    for batch in batches:
        unique_hashes, counts = np.unique(
            batch["hashes"].flatten().to_numpy(), return_counts=True
        )
        hashes = np.repeat(unique_hashes, np.minimum(counts, 2))
        hashes = hashes[np.argsort(_assign_shards(hashes, n_shards))]
        shard_ids = _assign_shards(hashes, n_shards)
        offsets = run_offsets(shard_ids)
        yield pa.record_batch(
            {
                "shard": shard_ids[offsets[:-1]],
                "codes": as_lists(offsets, hashes.astype(np.int32)),
            }
        )


def _build_shard_filter(
    shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    seen_once = np.zeros(_SEEN_ONCE_WORDS, np.int64)
    seen_twice = np.zeros(_SEEN_TWICE_WORDS, np.int64)
    for batch in batches:
        fingerprints, counts = np.unique(
            batch["codes"].flatten().to_numpy().view(np.uint32), return_counts=True
        )
        masks = _compute_bit_masks(fingerprints)
        is_duplicate = (counts > 1) | (
            seen_once[fingerprints % _SEEN_ONCE_WORDS] & masks == masks
        )
        np.bitwise_or.at(
            seen_twice,
            fingerprints[is_duplicate] % _SEEN_TWICE_WORDS,
            masks[is_duplicate],
        )
        np.bitwise_or.at(seen_once, fingerprints % _SEEN_ONCE_WORDS, masks)
    yield pa.record_batch({"shard": [shard[0].as_py()], "words": [seen_twice]})


@dataclass(frozen=True)
class RepeatFilter:
    """The seen-twice Bloom filter, stored as a DataFrame of shards."""

    shards: DataFrame
    n_shards: int

    @classmethod
    def of(cls, df: DataFrame) -> "RepeatFilter":
        """Build the filter from every element of the ``hashes`` array column. ``df`` is scanned twice."""
        n_hashes = df.agg(F.sum(F.size("hashes"))).first()[0] or 1
        n_shards = math.ceil(n_hashes / HASHES_PER_SHARD)
        fingerprints_df = map_batches(
            df.select("hashes"),
            lambda batches: _route_to_shards(batches, n_shards),
            "shard long, codes array<int>",
        )
        return cls(
            fingerprints_df.groupBy("shard").applyInArrow(
                _build_shard_filter, "shard long, words array<long>"
            ),
            n_shards,
        )

    @property
    def n_bytes(self) -> int:
        """The total size of the filter in bytes."""
        return self.n_shards * _SEEN_TWICE_WORDS * 8

    def broadcast(self) -> Callable[[np.ndarray], np.ndarray]:
        """Broadcast the full filter (``n_bytes``) and return a vectorised membership test for use in tasks."""
        n_shards = self.n_shards
        words = np.zeros((self.n_shards, _SEEN_TWICE_WORDS), np.int64)
        for batch in self.shards.toArrow().to_batches():
            words[batch["shard"].to_numpy()] = (
                batch["words"].flatten().to_numpy().reshape(-1, _SEEN_TWICE_WORDS)
            )
        broadcast_words = self.shards.sparkSession.sparkContext.broadcast(words.ravel())

        def might_contain(hashes: np.ndarray) -> np.ndarray:
            word_indices, masks = _locate_bits(hashes, n_shards)
            return broadcast_words.value[word_indices] & masks == masks

        return might_contain

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return rows whose ``hash`` is a candidate duplicate, using a semi join that scales to any filter size."""
        n_shards = self.n_shards

        def compute_addresses(hashes: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                _locate_bits(hashes.to_numpy(), n_shards), ["word", "mask"]
            )

        words_df = (
            self.shards.select("shard", F.posexplode("words").alias("place", "bits"))
            .filter("bits != 0")
            .select(
                (F.col("shard") * _SEEN_TWICE_WORDS + F.col("place")).alias("word"),
                "bits",
            )
        )
        address = make_arrow_udf(
            df.sparkSession, compute_addresses, "struct<word: long, mask: long>"
        )("hash")
        join_condition = F.expr(
            "address.word = word AND bits & address.mask = address.mask"
        )
        return (
            df.withColumn("address", address)
            .join(words_df, join_condition, "left_semi")
            .drop("address")
        )
