"""Words of whole text columns as numpy arrays, without a Python loop over texts.

A batch of texts is one UTF-8 buffer. Byte classes find the words, a polynomial
over byte codes gives every word a 64-bit code, and codes of consecutive words
combine into codes of shingles and windows. Equal words always have equal
codes; the tables below are fixed, so codes agree between executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; temporary arrays are about 40 times as large.
SLICE_BYTES = 500_000
#: Texts handled at once, so that a text's number fits in ``TEXT_BITS``.
SLICE_TEXTS = 4_000
TEXT_BITS = np.uint64(12)

_WHITE_SPACE = [0x20, *range(0x09, 0x0E)]
_RANDOM = np.random.Generator(np.random.PCG64(20240607))
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_MIX_1, _MIX_2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_POWERS: dict[np.uint64, np.ndarray] = {}


@dataclass(frozen=True)
class WordRule:
    """Which bytes separate words, and the code of every other byte."""

    separators: np.ndarray
    codes: np.ndarray


def _rule(separators: list[int], lower: bool) -> WordRule:
    is_separator = np.zeros(256, bool)
    is_separator[separators] = True
    codes = _BYTE_CODES.copy()
    if lower:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return WordRule(is_separator, codes)


#: Words are runs without ASCII white space.
SPACED = _rule(_WHITE_SPACE, lower=False)
#: The same, with A-Z lower-cased.
SPACED_LOWER = _rule(_WHITE_SPACE, lower=True)
#: Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters.
ALPHANUMERIC_LOWER = _rule(
    [b for b in range(0x80) if not chr(b).isalnum()],
    lower=True,
)


@dataclass(frozen=True)
class Words:
    """Words of a slice of texts: byte ranges in ``data``, codes, and first word of each text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray

    @property
    def count(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Number of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.count)


def mix(code: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit code over all bits of the result."""
    code = (code ^ (code >> np.uint64(33))) * _MIX_1
    code = (code ^ (code >> np.uint64(33))) * _MIX_2
    return code ^ (code >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    if base not in _POWERS or len(_POWERS[base]) < n:
        with np.errstate(over="ignore"):
            steps = np.full(max(n, SLICE_BYTES + 1), base)
            steps[0] = 1
            _POWERS[base] = np.cumprod(steps)
    return _POWERS[base][:n]


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into row ranges of about ``size`` bytes, one text at least.

    Yields first row, end row, the UTF-8 bytes and the rows' offsets in them.
    A null counts as an empty text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, row + SLICE_TEXTS)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _range_codes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, len(codes)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(_INVERSE, len(codes) + 1)[start])


def byte_range_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Codes of byte ranges, equal for equal bytes."""
    return _range_codes(_BYTE_CODES[data], start, end)


def split_words(data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Words:
    """Find the words of concatenated texts; no word crosses a text's end."""
    n = len(data)
    inside = np.empty(n + 2, bool)
    inside[0] = inside[-1] = False
    np.logical_not(rule.separators[data], out=inside[1:-1])
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    starts[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, start, end, _range_codes(rule.codes[data], start, end), np.searchsorted(start, offsets))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; for large arrays sorting is faster than hashing."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def window_codes(code: np.ndarray, n: int) -> np.ndarray:
    """Codes of all runs of ``n`` consecutive words, across text ends too."""
    width = 1
    while 2 * width <= n:
        code = mix(code[:-width] * _MIX_1 + (code[width:] ^ _MIX_2)) if len(code) > width else code[:0]
        width *= 2
    if n > width:
        gap = n - width
        code = mix(code[:-gap] * _MIX_2 + (code[gap:] ^ _MIX_1)) if len(code) > gap else code[:0]
    return code


def starts_of_windows(words: Words, n: int) -> np.ndarray:
    """Word numbers at which ``n`` words of the same text start."""
    if len(words.code) < n:
        return np.zeros(0, np.int64)
    text = words.text
    return np.flatnonzero(text[: len(text) - n + 1] == text[n - 1 :])


def distinct_shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of each text: codes sorted within it, and each text's first.

    A text with fewer words has its whole sequence as its one shingle; one
    without words has none.
    """
    texts = len(words.first) - 1
    at = starts_of_windows(words, n)
    codes = [window_codes(words.code, n)[at]]
    owner = [words.text[at]]
    short = words.count
    for size in range(1, n):
        of = np.flatnonzero(short == size)
        if len(of):
            codes.append(window_codes(words.code, size)[words.first[of]] + np.uint64(size))
            owner.append(of)
    code, owner = np.concatenate(codes), np.concatenate(owner)
    # One sort for all texts: the text's number in the top bits, the code in the rest.
    key = sorted_distinct((owner.astype(np.uint64) << (np.uint64(64) - TEXT_BITS)) | (code >> TEXT_BITS))
    first = np.searchsorted(key >> (np.uint64(64) - TEXT_BITS), np.arange(texts + 1, dtype=np.uint64))
    return mix(key << TEXT_BITS), first
