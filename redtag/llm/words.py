"""Vectorised word tokenisation and character lookups over chunks of texts."""

import string
from collections.abc import Callable
from functools import cached_property

import numpy as np

from redtag.llm.arrays import lengths_to_offsets, splitmix64

_SPACE = ord(" ")
_WORD_BYTES = frozenset((string.ascii_letters + string.digits).encode()) | frozenset(
    range(128, 256)
)
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else _SPACE for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """Texts split into words, which are indexed consecutively across all texts.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
    Text ``i`` covers word indices ``offsets[i]`` (inclusive) to ``offsets[i + 1]`` (exclusive).
    """

    def __init__(self, texts: list[bytes]):
        # Pad with trailing spaces so an eight-byte read from the start of any word stays in bounds.
        self._data = b" ".join([b"", *texts, b" " * 8]).translate(_NORMALISATION_TABLE)
        in_word = np.frombuffer(self._data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self._text_starts = lengths_to_offsets(len(text) + 1 for text in texts) + 1
        self.offsets = np.searchsorted(self._starts, self._text_starts)

    def __len__(self) -> int:
        return len(self._starts)

    def spelled(self, indices: np.ndarray | slice) -> list[bytes]:
        """Return the normalised bytes of the words at ``indices``."""
        return [
            self._data[start:end]
            for start, end in zip(
                self._starts[indices].tolist(), self._ends[indices].tolist()
            )
        ]

    def byte_span(
        self, text_index: int, first_word: int, last_word: int
    ) -> tuple[int, int]:
        """Return the byte range covering ``first_word`` through ``last_word``, relative to the start of their text."""
        text_start = self._text_starts[text_index]
        return int(self._starts[first_word] - text_start), int(
            self._ends[last_word] - text_start
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A hash of each word's length and first and last eight bytes. Hashes can collide, so verify any match."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        lengths = self._ends - self._starts
        packed_words = (
            uint64_view[self._starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_indices = np.flatnonzero(lengths > 8)
        packed_words[long_indices] ^= splitmix64(
            uint64_view[self._ends[long_indices] - 8]
        ) + lengths[long_indices].view(np.uint64)
        return splitmix64(packed_words)

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word. A text's last shingles cross into the next text."""
        n_shingles = max(0, len(self) - width + 1)
        shingle_hashes = self.hashes[:n_shingles]
        for offset in range(1, width):
            shingle_hashes = (
                shingle_hashes * _ODD_MULTIPLIER
                + self.hashes[offset : offset + n_shingles]
            )
        return shingle_hashes


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text`` as an array."""
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


class CharacterTable:
    """A lazy lookup table from characters to non-negative integers, computed once per distinct character."""

    def __init__(self, func: Callable[[str], int]):
        self._function = func
        self._values = np.empty(0, np.int32)

    def __call__(self, char_codes: np.ndarray) -> np.ndarray:
        if (pad_width := char_codes.max(initial=0) + 1 - len(self._values)) > 0:
            self._values = np.pad(self._values, (0, pad_width), constant_values=-1)
        values = self._values[char_codes]
        if values.min(initial=0) >= 0:
            return values
        for char_code in np.unique(char_codes[values < 0]).tolist():
            self._values[char_code] = self._function(chr(char_code))
        return self._values[char_codes]
