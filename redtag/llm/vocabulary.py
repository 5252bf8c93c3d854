"""Vocabulary and merge ranks for a byte-level BPE tokenizer."""

import json
import os
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from redtag.errors import InvalidInputError, MissingInputError

DEFAULT_FILE = "byte_bpe_50k.json"

# Unsupported tokenizer options that would change the token ids.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def _byte_alphabet() -> dict[int, int]:
    """Map code points in serialized tokens to bytes. Printable bytes map to themselves; others use 256 and up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, start=256))


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config["model"].get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(config["model"].get(option) for option in _MODEL_OPTIONS)
        and not any(
            token.get(option)
            for token in config["added_tokens"]
            for option in _ADDED_TOKEN_OPTIONS
        )
    )


class Vocabulary:
    """A BPE vocabulary. ``tokens`` maps ids to bytes, and ``merges`` holds the (left, right, merged) ids by rank.

    ``no_token`` is a sentinel id, one above the highest token id. It decodes to empty bytes and never merges.
    """

    def __init__(
        self,
        tokens: Mapping[int, bytes],
        merges: Sequence[Sequence[int]],
        special_tokens: Mapping[str, int],
    ):
        self.specials = dict(special_tokens)
        id_to_bytes = {
            **tokens,
            **{token_id: text.encode() for text, token_id in special_tokens.items()},
        }
        self.no_token = max(id_to_bytes) + 1
        self.tokens = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.no_token + 1)],
            pa.binary(),
        )
        self.merges = np.array(merges, np.int32).reshape(-1, 3)
        byte_to_id = {
            token[0]: token_id for token_id, token in tokens.items() if len(token) == 1
        }
        if len(byte_to_id) < 256 or not self._merges_build_upwards():
            raise InvalidInputError(
                "A vocabulary needs all 256 bytes, and must make each token once, before using it."
            )
        self.byte_ids = np.array([byte_to_id[byte] for byte in range(256)], np.int32)

        # Append a sentinel larger than any pair key so that ``ranks`` needs no bounds check.
        keys = np.append(
            self._pair_key(self.merges[:, 0], self.merges[:, 1]), np.iinfo(np.int64).max
        )
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]
        self.byte_pair_ranks = self.ranks(
            self.byte_ids[:, None], self.byte_ids[None, :]
        ).astype(np.int32)

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a local ``tokenizers`` JSON file. Defaults to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        file = Path(path or Path(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_FILE))
        if not file.is_file():
            raise MissingInputError(
                f"There is no tokenizer at {file}; name its path or set TOKENIZER_DIR."
            )
        config = json.loads(file.read_bytes())
        if not _is_plain_byte_level(config):
            raise InvalidInputError(f"{file} is not a plain byte-level BPE tokenizer.")
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens = {
            ids[token]: token.translate(alphabet).encode("latin-1")
            for token in ids.keys() - special_tokens.keys()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        return cls(
            tokens,
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            special_tokens,
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or -1 if the pair has no merge."""
        keys = self._pair_key(left, right)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], -1)

    @staticmethod
    def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _merges_build_upwards(self) -> bool:
        """Check that each merged token is produced exactly once, before any merge that uses it.

        A merge can then only create pairs of higher rank, so a single pass in rank order encodes correctly.
        """
        ranks = np.arange(len(self.merges))
        rank_by_token = np.full(self.no_token, -1)
        rank_by_token[self.merges[:, 2]] = ranks
        left, right, merged = rank_by_token[self.merges.T]
        return bool(np.all((left < ranks) & (right < ranks) & (merged == ranks)))
