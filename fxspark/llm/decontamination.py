"""Benchmark passages in training documents, found by a prefix-filtered containment join."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.llm.words import ALPHANUMERIC_LOWER, Words, split_words, starts_of_windows, text_slices, window_codes

#: Words of a shingle, or all words of a window that has fewer.
SHINGLE_WORDS = 3
#: Benchmark windows searched in one pass; about 100 bytes each on the driver and in every task.
WINDOWS_PER_PASS = 200_000


@dataclass(frozen=True)
class Windows:
    """Benchmark windows of one pass: item, length, and word codes padded with zeros."""

    item: np.ndarray
    length: np.ndarray
    codes: np.ndarray

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window, offset and code of every shingle in the windows that use this size."""
        rows = np.flatnonzero(np.minimum(self.length, SHINGLE_WORDS) == size)
        codes = self.codes[rows]
        parts = [
            (rows[fits], np.full(fits.sum(), at), window_codes(codes[fits, at : at + size].ravel(), size)[::size])
            for at in range(self.codes.shape[1] - size + 1)
            if (fits := self.length[rows] >= at + size).any()
        ]
        if not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        return tuple(np.concatenate(x) for x in zip(*parts))


def _benchmark_windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, _, data, offsets in text_slices(batch.column(1)):
            words = split_words(data, offsets, ALPHANUMERIC_LOWER)
            at = starts_of_windows(words, size)
            short = np.flatnonzero((words.count > 0) & (words.count < size))
            start = np.concatenate((at, words.first[short]))
            length = np.concatenate((np.full(len(at), size), words.count[short]))
            place = start[:, None] + np.arange(size)
            codes = np.where(
                np.arange(size) < length[:, None], np.append(words.code, np.uint64(0)).take(place, mode="clip"), np.uint64(0)
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(words.text[start] + row)),
                    pa.array(length),
                    pa.array([x.tobytes() for x in codes.astype("<u8")], pa.binary()),
                ],
                ["item", "length", "codes"],
            )


def _passes(benchmark: DataFrame, size: int) -> Iterator[Windows]:
    """Distinct benchmark windows in blocks of bounded size."""
    windows = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .mapInArrow(lambda batches: _benchmark_windows(batches, size), "item string, length bigint, codes binary")
        .distinct()
    )
    blocks = -(-windows.count() // WINDOWS_PER_PASS)
    for block in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("codes", "item"), F.lit(blocks)) == block).toPandas()
        codes = np.frombuffer(b"".join(rows["codes"]), "<u8").reshape(len(rows), size)
        yield Windows(rows["item"].to_numpy(object), rows["length"].to_numpy(np.int64), codes.astype(np.uint64))


def _found(words: Words, size: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the texts that hold one of the ``wanted`` shingles (sorted), and which."""
    at = starts_of_windows(words, size)
    code = window_codes(words.code, size)[at]
    which = np.searchsorted(wanted, code)
    same = wanted.take(which, mode="clip") == code
    return at[same], which[same]


def _count_shingles(batches: Iterator[pa.RecordBatch], wanted: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    totals = {size: np.zeros(len(codes), np.int64) for size, codes in wanted.items()}
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0)):
            words = split_words(data, offsets, ALPHANUMERIC_LOWER)
            for size, codes in wanted.items():
                totals[size] += np.bincount(_found(words, size, codes)[1], minlength=len(codes))
    for size, total in totals.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(seen), size)), pa.array(seen), pa.array(total[seen])], ["size", "shingle", "n"]
        )


@dataclass(frozen=True)
class Prefixes:
    """The rarest shingle of every window: its code, and the windows and offsets it stands for."""

    code: np.ndarray
    first: np.ndarray
    window: np.ndarray
    offset: np.ndarray


def _rarest_shingles(windows: Windows, texts: DataFrame) -> dict[int, Prefixes]:
    shingles = {size: windows.shingles(size) for size in range(1, SHINGLE_WORDS + 1)}
    wanted = {size: np.unique(code) for size, (_, _, code) in shingles.items() if len(code)}
    counts = (
        texts.select("text")
        .mapInArrow(lambda batches: _count_shingles(batches, wanted), "size bigint, shingle bigint, n bigint")
        .groupBy("size", "shingle")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    out = {}
    for size, codes in wanted.items():
        total = np.zeros(len(codes), np.int64)
        of = counts[counts["size"] == size]
        total[of["shingle"].to_numpy(np.int64)] = of["n"]
        window, offset, code = shingles[size]
        number = np.searchsorted(codes, code)
        order = np.lexsort((offset, number, total[number], window))
        best = order[np.concatenate(([True], window[order][1:] != window[order][:-1]))]
        best = best[np.argsort(number[best], kind="stable")]
        used, first = np.unique(number[best], return_index=True)
        out[size] = Prefixes(codes[used], np.append(first, len(best)), window[best], offset[best])
    return out


def _contained(words: Words, windows: Windows, prefixes: dict[int, Prefixes]) -> tuple[np.ndarray, np.ndarray]:
    """Start and window of every occurrence of a benchmark window in the texts."""
    starts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    text = words.text
    for size, prefix in prefixes.items():
        place, which = _found(words, size, prefix.code)
        many = prefix.first[which + 1] - prefix.first[which]
        entry = np.repeat(prefix.first[which] - np.cumsum(many) + many, many) + np.arange(many.sum())
        window, owner = prefix.window[entry], text[np.repeat(place, many)]
        start = np.repeat(place, many) - prefix.offset[entry]
        length = windows.length[window]
        fits = (start >= words.first[owner]) & (start + length <= words.first[owner + 1])
        start, window, length = start[fits], window[fits], length[fits]
        for i in range(windows.codes.shape[1]):
            same = (i >= length) | (words.code.take(start + i, mode="clip") == windows.codes[window, i])
            start, window, length = start[same], window[same], length[same]
        starts.append(start)
        found.append(window)
    return np.concatenate(starts), np.concatenate(found)


def _mark(
    batches: Iterator[pa.RecordBatch], windows: Windows, prefixes: dict[int, Prefixes], text_column: int
) -> Iterator[pa.RecordBatch]:
    """Add this pass's hit words and items (last three columns) to those of the passes before."""
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(text_column)):
            part = batch.slice(row, end - row)
            words = split_words(data, offsets, ALPHANUMERIC_LOWER)
            start, window = _contained(words, windows, prefixes)
            hits, items = part.column(part.num_columns - 2).to_pylist(), part.column(part.num_columns - 1).to_pylist()
            owner = words.text[start]
            for text in np.unique(owner):
                mine = owner == text
                at, which = start[mine] - words.first[text], window[mine]
                inside = np.zeros(words.count[text] + 1, np.int64)
                np.add.at(inside, at, 1)
                np.add.at(inside, at + windows.length[which], -1)
                covered = np.flatnonzero(np.cumsum(inside)[:-1])
                hits[text] = np.union1d(np.array(hits[text], np.int64), covered)
                items[text] = sorted({*items[text], *windows.item[which]} - {None})
            found = [pa.array(words.count), pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*part.columns[:-3], *found], part.schema.names)


def _pass(windows: Windows, prefixes: dict[int, Prefixes], text: int) -> Callable:
    return lambda batches: _mark(batches, windows, prefixes, text)


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Find the words of each document that belong to passages of benchmark items.

    ``documents`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``.
    Words are runs of ASCII letters
    (lower-cased), digits and non-ASCII characters. Every run of
    ``window_words`` words of an item is a window; an item with fewer words is
    one window. Returns every row of ``documents``, with all its
    columns and ``n_words``, ``hit_words`` (numbers of the words inside any
    occurrence of a window, from 0) and ``items`` (ids, as text, of items with an
    occurring window, sorted); input columns of these names are replaced.

    A document contains a window only if it contains the window's rarest
    shingle, by counts over all documents. So only places with such a shingle
    are looked at; those where the window would cross the document's ends are
    dropped, and the rest is compared word by word. Windows are searched in
    passes of bounded size within one scan, so nothing sent to the tasks grows
    with the benchmark, and documents are never shuffled.

    Null and empty texts have no words, and an item without words has no
    window. Items with equal texts are all reported; an item without an id
    marks words but is not listed.
    """
    documents = documents.drop("n_words", "hit_words", "items")
    found = documents.withColumns(
        {
            "n_words": F.lit(0).cast("bigint"),
            "hit_words": F.array().cast("array<bigint>"),
            "items": F.array().cast("array<string>"),
        }
    )
    columns = ", ".join(f"`{name}` {kind}" for name, kind in found.dtypes)
    text = documents.columns.index("text")
    none = Windows(np.zeros(0, object), np.zeros(0, np.int64), np.zeros((0, window_words), np.uint64))
    for windows in [*_passes(benchmark, window_words)] or [none]:
        prefixes = _rarest_shingles(windows, documents) if len(windows.item) else {}
        found = found.mapInArrow(_pass(windows, prefixes, text), columns)
    return found
