r"""Pre-tokenize texts into the pieces within which byte-level BPE applies merges.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Their boundaries depend only on adjacent characters, so a whole chunk of texts is split with vectorized operations.
"""

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from redtag.llm.arrays import as_lists, lengths_to_offsets
from redtag.llm.words import CharacterTable, code_points

# One letter, one digit and one other non-whitespace character. Each index is a class ID; whitespace comes last.
_CLASS_REPRESENTATIVES = "a1!"
_WHITE_SPACE = len(_CLASS_REPRESENTATIVES)
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")


def _classify_char(character: str) -> int:
    """Return the character's class ID.

    Uses ``tokenizers`` because it defines the file format and its Unicode version may differ from Python's.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    class_matches = (
        len(pre_tokenize(representative + character)) == 1
        for representative in _CLASS_REPRESENTATIVES
    )
    return next(
        (class_id for class_id, is_match in enumerate(class_matches) if is_match),
        _WHITE_SPACE,
    )


_classify_chars = CharacterTable(_classify_char)


def _find_piece_starts(text: str, hard_boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of piece starts, with one entry per character plus the end. No piece crosses a hard boundary."""
    codepoints = code_points(text)
    classes = _classify_chars(codepoints)
    starts = hard_boundaries.copy()
    starts[1:-1] |= classes[1:] != classes[:-1]
    # Split off the last whitespace character before non-whitespace. If it is a plain space, it joins the next piece.
    is_last_whitespace = (
        (classes[:-1] == _WHITE_SPACE)
        & (classes[1:] != _WHITE_SPACE)
        & ~hard_boundaries[1:-1]
    )
    starts[:-2] |= is_last_whitespace
    starts[1:-1] &= ~(is_last_whitespace & (codepoints[:-1] == ord(" ")))
    for contraction in _CONTRACTION.finditer(text):
        start, end = contraction.span()
        if starts[start] and not (
            hard_boundaries[start + 1] or hard_boundaries[end - 1]
        ):
            starts[start + 1], starts[end] = False, True
    return starts


def _find_special_token_spans(
    texts: list[str], offsets: np.ndarray, special_tokens: Collection[str]
) -> list[tuple[int, int]]:
    if not special_tokens:
        return []
    pattern = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    return [
        (offset + m.start(), offset + m.end())
        for offset, text in zip(offsets, texts)
        for m in pattern.finditer(text)
    ]


def split_pieces(texts: list[bytes], special_tokens: Collection[str]) -> pa.ListArray:
    """Split each text into pieces, returned as bytes. Each occurrence of a special token becomes its own piece."""
    decoded = [text.decode(errors="replace") for text in texts]
    joined = "".join(decoded)
    offsets = lengths_to_offsets(map(len, decoded))
    spans = _find_special_token_spans(decoded, offsets, special_tokens)
    hard_boundaries = np.zeros(len(joined) + 1, bool)
    hard_boundaries[offsets] = hard_boundaries[np.array(spans, np.int64)] = True
    starts = _find_piece_starts(joined, hard_boundaries)
    for start, end in spans:
        starts[start + 1 : end] = False

    data = joined.encode()
    byte_offsets = np.flatnonzero(np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80)
    boundaries = np.flatnonzero(starts)
    buffers = [
        None,
        pa.py_buffer(byte_offsets[boundaries].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return as_lists(
        np.searchsorted(boundaries, offsets),
        pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers),
    )
