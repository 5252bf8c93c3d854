"""Byte-level BPE encoding using a pair occurrence index, and decoding.

Each task concatenates the distinct pre-tokenized pieces of its texts and indexes every mergeable pair by rank.
It then processes the ranks in ascending order, merges all occurrences of each pair at once, and indexes the
newly created pairs. Each partition is indexed a few megabytes at a time, and no shuffle is required.
"""

import heapq
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from redtag.llm.arrays import as_lists, chunk_by_size, lengths_to_offsets
from redtag.llm.pretokenizer import split_pieces
from redtag.llm.vocabulary import Vocabulary
from redtag.llm.workers import BATCH_BYTES, CHUNK_BYTES, make_arrow_udf, map_text_chunks


class _PairIndex:
    """Stores pieces as linked lists of tokens and maps each merge rank to the start positions of its pair.

    A sentinel position at the end represents "no neighbour". A merge leaves stale positions in the lists of
    the pairs it invalidates; they are filtered out when that rank is processed.
    """

    def __init__(self, pieces: pa.BinaryArray, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._offsets = lengths_to_offsets(pc.binary_length(pieces).to_numpy())
        sentinel = int(self._offsets[-1])
        data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8, sentinel)
        self._tokens = np.append(
            vocabulary.byte_ids[data], np.int32(vocabulary.no_token)
        )
        self._next = np.arange(1, sentinel + 2, dtype=np.int32)
        self._previous = np.arange(-1, sentinel, dtype=np.int32)
        self._next[self._offsets - 1] = self._previous[self._offsets] = sentinel
        for text, token in vocabulary.specials.items():
            if (piece_idx := pc.index(pieces, text.encode()).as_py()) >= 0:
                self._tokens[
                    self._offsets[piece_idx] : self._offsets[piece_idx + 1]
                ] = vocabulary.no_token
                self._tokens[self._offsets[piece_idx]] = token

        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        ranks = vocabulary.byte_pair_ranks[data, np.roll(data, -1)]
        ranks[self._offsets[1:] - 1] = -1
        self._file(np.arange(sentinel, dtype=np.int32), ranks)

    def merge_all(self) -> pa.ListArray:
        """Apply all applicable merges and return each piece's token ids."""
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            self._merge(
                np.concatenate(self._occurrences.pop(rank)),
                *self._vocabulary.merges[rank].tolist(),
            )
        remaining = np.flatnonzero(self._tokens != self._vocabulary.no_token)
        return as_lists(
            np.searchsorted(remaining, self._offsets), self._tokens[remaining]
        )

    def _file(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        mergeable = ranks >= 0
        entries = ranks[mergeable].astype(np.int64) << 32 | positions[mergeable]
        if not len(entries):
            return
        entries.sort()
        positions = entries.astype(np.int32)
        entries >>= 32
        boundaries = (entries[1:] != entries[:-1]).nonzero()[0] + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(entries)]):
            rank = entries.item(start)
            if rank not in self._occurrences:
                heapq.heappush(self._active_ranks, rank)
            self._occurrences.setdefault(rank, []).append(positions[start:end])

    def _merge(self, positions: np.ndarray, left: int, right: int, merged: int) -> None:
        tokens, next_pos = self._tokens, self._next
        positions = positions[
            (tokens.take(positions) == left)
            & (tokens.take(next_pos.take(positions)) == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = next_pos.take(positions)
        tokens[positions], tokens[right_positions] = merged, self._vocabulary.no_token
        next_pos[positions] = successors = next_pos.take(right_positions)
        self._previous[successors] = positions
        # A predecessor that was itself just merged is already in ``positions``.
        predecessors = self._previous.take(positions)
        affected = np.concatenate(
            [predecessors[tokens.take(predecessors) != merged], positions]
        )
        self._file(
            affected,
            self._vocabulary.ranks(
                tokens.take(affected), tokens.take(next_pos.take(affected))
            ),
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated token, keeping every other pair from the left."""
        indices = np.arange(len(positions))
        continues_run = np.append(False, self._next[positions[:-1]] == positions[1:])
        run_starts = np.maximum.accumulate(np.where(continues_run, 0, indices))
        return positions[(indices - run_starts) % 2 == 0]


def encode_texts(texts: list[bytes], vocabulary: Vocabulary) -> pa.ListArray:
    """Encode UTF-8 texts to token ids using a single shared pair index."""
    chunks = chunk_by_size(map(len, texts), CHUNK_BYTES)
    pieces = pa.concat_arrays(
        [split_pieces(texts[chunk], vocabulary.specials) for chunk in chunks]
    )
    distinct = pieces.values.dictionary_encode()
    encoded = (
        _PairIndex(distinct.dictionary, vocabulary).merge_all().take(distinct.indices)
    )
    return pa.ListArray.from_arrays(
        encoded.offsets.take(pieces.offsets), encoded.values
    )


def decode_ids(token_ids: pa.ListArray, vocabulary: Vocabulary) -> pa.StringArray:
    """Decode each list of token ids to text."""
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    tokens = vocabulary.tokens.take(
        np.where(ids < 0, vocabulary.no_token, np.minimum(ids, vocabulary.no_token))
    )
    texts = pc.binary_join(
        as_lists(
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy()),
            tokens,
        ),
        b"",
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


class Tokenizer:
    """BPE tokenizer backed by a broadcast vocabulary. The broadcast size does not depend on the corpus."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self._spark = spark
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(self, docs: DataFrame, index_bytes: int = BATCH_BYTES) -> DataFrame:
        """Add ``token_ids`` by encoding the full ``text`` without truncation, padding or added tokens.

        Null or empty text yields no ids, and a special token's string maps to that token. A row's ids depend
        only on its own text. ``index_bytes`` sets the amount of text per index and affects only speed and memory.
        """
        vocab_bc = self._vocabulary
        ids = map_text_chunks(
            self._spark,
            lambda texts: encode_texts(texts, vocab_bc.value),
            "array<int>",
            index_bytes,
        )
        return docs.withColumn("token_ids", ids)

    def decoded(self, token_ids: Column | str) -> Column:
        """Decode an array of token ids to text, including special tokens.

        A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes
        are replaced with U+FFFD.
        """
        vocab_bc = self._vocabulary
        return make_arrow_udf(
            self._spark, lambda ids: decode_ids(ids, vocab_bc.value), "string"
        )(token_ids)

    def round_trip(self, index_bytes: int = BATCH_BYTES) -> Column:
        """Encode and decode the ``text`` column in one worker, returning a struct of ``token_ids`` and ``decoded``."""
        vocab_bc = self._vocabulary

        def encode_and_decode(texts: list[bytes]) -> pa.StructArray:
            ids = encode_texts(texts, vocab_bc.value)
            return pa.StructArray.from_arrays(
                [ids, decode_ids(ids, vocab_bc.value)], ["token_ids", "decoded"]
            )

        return map_text_chunks(
            self._spark,
            encode_and_decode,
            "struct<token_ids: array<int>, decoded: string>",
            index_bytes,
        )
