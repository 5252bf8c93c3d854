"""Detect license notices anywhere in a text.

Templates are grouped by length. For each length, the text is scanned with sliding windows of twice that length
and 50% overlap, so every passage of that length is fully contained in a window. MinHash LSH retrieves candidate
templates per window, and exact shingle containment verifies them. The templates are broadcast to avoid a shuffle.
"""

import math
import pickle
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redtag.errors import InvalidInputError
from redtag.llm.arrays import HashIndex, chunk_by_size, find_parent_indices, splitmix64
from redtag.llm.license_templates import CATEGORIES, TEMPLATES, Template
from redtag.llm.words import TokenizedTexts
from redtag.llm.workers import map_text_chunks
from redtag.session import max_broadcast_bytes

ROWS_PER_BAND = 2

_HASHES_PER_CHUNK = 1 << 20
_MATCHES_SCHEMA = "array<struct<license_id: string, category: string, containment: double, start: int, end: int>>"


def compute_num_bands(similarity: float, false_negative_rate: float) -> int:
    """Return the number of LSH bands needed to stay within ``false_negative_rate`` at this Jaccard similarity."""
    return math.ceil(
        math.log(false_negative_rate) / math.log1p(-(similarity**ROWS_PER_BAND))
    )


class _ShingledTemplate:
    """A template represented as a set of two-word shingles."""

    def __init__(self, template: Template, min_containment: float):
        tokenized = TokenizedTexts([template.text.encode()])
        words = tokenized.spelled(slice(None))
        if len(words) < 2:
            raise InvalidInputError(
                f"A template of {template.license_id} has fewer than two words."
            )
        self.template = template
        self.hashes = tokenized.shingles(2)
        self.shingles = frozenset(pairwise(words))
        self.needed = max(1, math.ceil(min_containment * len(self.shingles) - 1e-9))
        self._numbers = {word for word in words if word.isdigit()}

    def passages(
        self, words: list[bytes], shingles: list[tuple[bytes, bytes]]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (shared shingle count, first word index, last word index) for each matching passage.

        A match is no longer than the template, meets the containment threshold and has all the template's numbers.
        """
        positions = [
            i for i, shingle in enumerate(shingles) if shingle in self.shingles
        ]
        window_counts, end = Counter(), 0
        for first in positions[: max(0, len(positions) - self.needed + 1)]:
            while end < len(positions) and positions[end] < first + len(self.hashes):
                window_counts[shingles[positions[end]]] += 1
                end += 1
            last = positions[end - 1] + 1
            if len(window_counts) >= self.needed and self._numbers.issubset(
                words[first : last + 1]
            ):
                yield len(window_counts), first, last
            window_counts[shingles[first]] -= 1
            if not window_counts[shingles[first]]:
                del window_counts[shingles[first]]


class _LicenseMatch(NamedTuple):
    containment: float
    n_shared: int
    first_word: int
    last_word: int
    template: Template


class _BandIndex:
    """MinHash LSH index over templates with at most ``stride`` shingles."""

    def __init__(
        self, patterns: list[_ShingledTemplate], stride: int, false_negative_rate: float
    ):
        self._patterns, self._stride = patterns, stride
        # Worst case: a window just meets the containment threshold and all its other shingles are distinct.
        min_similarity = min(
            p.needed / (2 * stride + len(p.shingles) - p.needed) for p in patterns
        )
        self._n_bands = compute_num_bands(min_similarity, false_negative_rate)
        self._multipliers = (
            splitmix64(np.arange(1, self._n_bands * ROWS_PER_BAND + 1, dtype=np.uint64))
            | 1
        )
        self._bands = HashIndex(
            np.concatenate(
                [self._band_keys(pattern.hashes[None, :]) for pattern in patterns]
            )
        )
        self._known = HashIndex(
            np.unique(np.concatenate([pattern.hashes for pattern in patterns]))
        )
        self._fewest_needed = min(pattern.needed for pattern in patterns)

    def _band_keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return the band keys for each row of shingle hashes, flattened in row-major order."""
        signatures = (hashes[:, :, None] * self._multipliers).min(axis=1)
        return splitmix64(signatures).reshape(-1, ROWS_PER_BAND).sum(axis=1)

    def _windows(
        self, tokenized: TokenizedTexts, shingles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last shingle index of each window with enough template shingles to match."""
        positions, _ = self._known.join(shingles)
        text_starts = tokenized.offsets[
            find_parent_indices(tokenized.offsets, positions)
        ]
        aligned = positions - (positions - text_starts) % self._stride
        starts, counts = np.unique(
            np.concatenate([aligned, aligned[aligned > text_starts] - self._stride]),
            return_counts=True,
        )
        ends = np.minimum(
            starts + 2 * self._stride - 1,
            tokenized.offsets[find_parent_indices(tokenized.offsets, starts) + 1] - 2,
        )
        is_candidate = (counts >= self._fewest_needed) & (ends >= starts)
        return starts[is_candidate], ends[is_candidate]

    def retrieve(
        self, tokenized: TokenizedTexts, shingles: np.ndarray
    ) -> Iterator[tuple[int, int, list[_ShingledTemplate]]]:
        """Yield each candidate window's first and last word index, and the templates that share a band with it."""
        starts, ends = self._windows(tokenized, shingles)
        for chunk in chunk_by_size(
            np.full(len(starts), 2 * self._stride * len(self._multipliers)),
            _HASHES_PER_CHUNK,
        ):
            windows = np.minimum(
                starts[chunk, None] + np.arange(2 * self._stride), ends[chunk, None]
            )
            probes, entries = self._bands.join(self._band_keys(shingles[windows]))
            candidate_mask = np.zeros((len(windows), len(self._patterns)), bool)
            candidate_mask[probes // self._n_bands, entries // self._n_bands] = True
            for window, row in zip(windows.tolist(), candidate_mask):
                yield window[0], window[-1] + 1, [
                    self._patterns[i] for i in np.flatnonzero(row)
                ]


def _resolve_overlaps(matches: Iterable[_LicenseMatch]) -> list[_LicenseMatch]:
    """Keep the match with the highest containment where matches overlap, since related licenses share most words."""
    selected, covered = [], set()
    for match in sorted(matches, reverse=True):
        if covered.isdisjoint(
            word_range := range(match.first_word, match.last_word + 1)
        ):
            selected.append(match)
            covered.update(word_range)
    return sorted(selected, key=lambda match: match.first_word)


class LicenseScanner:
    """Finds passages that are no longer than a template and contain at least ``min_containment`` of its shingles.

    The number of LSH bands is chosen so that the probability of missing a match is at most ``false_negative_rate``.
    """

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        min_containment: float = 0.8,
        false_negative_rate: float = 1e-6,
    ):
        by_stride = defaultdict(list)
        for pattern in (
            _ShingledTemplate(template, min_containment) for template in templates
        ):
            by_stride[1 << (len(pattern.hashes) - 1).bit_length()].append(pattern)
        self._indexes = [
            _BandIndex(patterns, stride, false_negative_rate)
            for stride, patterns in by_stride.items()
        ]

    def _finds(self, tokenized: TokenizedTexts) -> Iterator[_LicenseMatch]:
        hashes = tokenized.shingles(2)
        for index in self._indexes:
            for start, end, patterns in index.retrieve(tokenized, hashes):
                words = tokenized.spelled(slice(start, end + 1))
                shingles = list(pairwise(words))
                for pattern in patterns:
                    for n_shared, first, last in pattern.passages(words, shingles):
                        containment = n_shared / len(pattern.shingles)
                        yield _LicenseMatch(
                            containment,
                            n_shared,
                            start + first,
                            start + last,
                            pattern.template,
                        )

    def scan(self, texts: list[bytes]) -> list[list[tuple[str, str, float, int, int]]]:
        """Return the license ID, category, containment and byte span of each text's matches, ordered by position."""
        tokenized = TokenizedTexts(texts)
        matches = [[] for _ in texts]
        for match in _resolve_overlaps(set(self._finds(tokenized))):
            text_idx = find_parent_indices(tokenized.offsets, match.first_word)
            span = tokenized.byte_span(text_idx, match.first_word, match.last_word)
            matches[text_idx].append(
                (
                    match.template.license_id,
                    match.template.category,
                    match.containment,
                    *span,
                )
            )
        return matches


def find_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Add a ``license_matches`` array of all license notices in ``text``. It is empty for null or empty text.

    Each match has ``license_id``, ``category``, ``containment``, and ``start`` and ``end`` UTF-8 byte offsets.
    """
    spark = docs.sparkSession
    scanner = scanner or LicenseScanner()
    if len(pickle.dumps(scanner)) > max_broadcast_bytes(spark):
        raise InvalidInputError(
            "The catalogue exceeds the broadcast limit; raise that, or scan for its parts in turn."
        )
    scanner_bc = spark.sparkContext.broadcast(scanner)
    return docs.withColumn(
        "license_matches",
        map_text_chunks(
            spark, lambda texts: scanner_bc.value.scan(texts), _MATCHES_SCHEMA
        ),
    )


def strictest_category(matches: Column) -> Column:
    """Return the most restrictive category among the matches, or null if there are none."""
    categories = F.filter(
        F.lit(list(CATEGORIES)),
        lambda category: F.array_contains(matches.category, category),
    )
    return F.try_element_at(categories, F.lit(-1))
