"""Token ids of whole text columns, encoding each distinct word once."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from fxspark.llm.words import SPACED, byte_range_codes, text_slices

#: Words kept between slices of text; about 40 bytes each.
CACHED_WORDS = 1_000_000
#: How byte-level vocabularies of this kind split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(path: str | None) -> str:
    """``path``, or the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _printable_bytes() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for
    characters from 256 on, in order.
    """
    own = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place is white space outside ASCII."""
    one, two, three = (np.where(at >= i, data[np.maximum(at - i, 0)], 0) for i in (1, 2, 3))
    general = (two == 0x80) & ((one <= 0x8A) | (one == 0xA8) | (one == 0xA9) | (one == 0xAF))
    return (
        ((two == 0xC2) & ((one == 0x85) | (one == 0xA0)))
        | ((three == 0xE1) & (two == 0x9A) & (one == 0x80))
        | ((three == 0xE2) & (general | ((two == 0x81) & (one == 0x9F))))
        | ((three == 0xE3) & (two == 0x80) & (one == 0x80))
    )


def _ragged(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all elements of the ranges that start at ``first``, and where each range begins among them."""
    begin = np.concatenate(([0], np.cumsum(size)))
    return np.repeat(first - begin[:-1], size) + np.arange(begin[-1]), begin


class ColumnEncoder:
    """Encodes text columns with a byte-level vocabulary.

    Such a tokenizer never joins a character to white space that follows it, so
    a text's ids are those of its words, each with the white space before it,
    one after the other. Each distinct word is encoded once, many in one call.
    """

    def __init__(self, path: str):
        model = json.loads(Path(path).read_text())
        byte_of = {char: byte for byte, char in _printable_bytes().items()}
        special = {x["content"]: x["id"] for x in model["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("column", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.token_bytes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for text, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.token_bytes[i] = len(text)
        self._forget()

    def _forget(self) -> None:
        self.code, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.first, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield row ranges with the ids of their texts and each text's offset in them."""
        for row, end, data, offsets in text_slices(column):
            yield row, end, *self._ids(data, offsets)

    def _learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, code: np.ndarray) -> None:
        """Encode new words and add them to the table, which stays sorted by code."""
        space = SPACED.separators
        joins = space[data[start]] & ~space[data[end - 1]] & ~_after_wide_space(data, end)
        order = np.concatenate((np.flatnonzero(joins), np.flatnonzero(~joins)))
        place, begin = _ragged(start[joins], end[joins] - start[joins])
        parts = [self.encoding.encode_to_numpy(data[place].tobytes().decode(), allowed_special="all")]
        size = np.diff(np.searchsorted(np.cumsum(self.token_bytes[parts[0]]), begin, "right"))
        alone = [
            self.encoding.encode_to_numpy(data[start[i] : end[i]].tobytes().decode(), allowed_special="all")
            for i in np.flatnonzero(~joins)
        ]
        size = np.concatenate((size, np.array([len(x) for x in alone], np.int64)))
        first = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, *parts, *alone])
        codes = np.concatenate((self.code, code[order]))
        by_code = np.argsort(codes)
        self.code = codes[by_code]
        self.first = np.concatenate((self.first, first))[by_code]
        self.size = np.concatenate((self.size, size))[by_code]

    def _ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        space = SPACED.separators[data]
        begins = np.zeros(len(data) + 1, bool)
        at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        begins[at[~_after_wide_space(data, at)]] = True
        begins[offsets] = True
        start = np.flatnonzero(begins[:-1])
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        end = np.append(start[1:], len(data))
        code = byte_range_codes(data, start, end)
        if len(self.code) > CACHED_WORDS:
            self._forget()
        order = np.argsort(code)
        ranked = code[order]
        fresh = np.append(True, ranked[1:] != ranked[:-1])
        distinct, sample = ranked[fresh], order[fresh]
        new = self.code.take(np.searchsorted(self.code, distinct), mode="clip") != distinct if len(self.code) else fresh[fresh]
        if new.any():
            self._learn(data, start[sample[new]], end[sample[new]], distinct[new])
        word = np.empty(len(code), np.int64)
        word[order] = np.searchsorted(self.code, distinct)[np.cumsum(fresh) - 1]
        place, begin = _ragged(self.first[word], self.size[word])
        return self.ids[place], begin[np.searchsorted(start, offsets)]
