"""Passages that repeat across documents, found with an FM-index for every shard of the corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.llm.fm_index import FmIndex
from fxspark.llm.storage import stored
from fxspark.llm.words import SPACED, Words, mix, split_words, starts_of_windows, text_slices, window_codes

#: Words of the shingles that choose a window's shard.
KEY_WORDS = 4
#: Segments that one task indexes, on average; about 20 words each.
SEGMENTS_PER_SHARD = 100_000
#: Different segments with the same key that may stay together.
SEGMENTS_PER_KEY = 500


def _segments(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same key: first word, number of windows, key.

    A window's key is the smallest code of its shingles, so equal windows have
    equal keys wherever they stand, and neighbours mostly share theirs.
    """
    at = starts_of_windows(words, window)
    if not len(at):
        return at, at, np.zeros(0, np.uint64)
    shingle = mix(window_codes(words.code, KEY_WORDS))
    key = shingle[at]
    for i in range(1, window - KEY_WORDS + 1):
        key = np.minimum(key, shingle[at + i])
    begins = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (at[1:] != at[:-1] + 1)))
    return at[begins], np.diff(np.append(begins, len(at))), key[begins]


def _keys(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, _, data, offsets in text_slices(batch.column(1)):
            words = split_words(data, offsets, SPACED)
            start, _, key = _segments(words, window)
            owner = batch.column(0).take(pa.array(words.text[start] + row))
            yield pa.RecordBatch.from_arrays([owner, pa.array(key.view(np.int64))], ["doc_id", "key"])


def _content(words: Words, start: int, count: int) -> bytes:
    return hashlib.blake2b(words.code[start : start + count].tobytes(), digest_size=16).digest()


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Segments of each text whose key is listed beside it, with a digest of their words."""
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            words = split_words(data, offsets, SPACED)
            start, windows, key = _segments(words, window)
            listed = batch.column(2).slice(row, end - row)
            pairs = np.stack((np.repeat(np.arange(end - row), listed.value_lengths().to_numpy()), listed.flatten().to_numpy()))
            wanted = np.sort(mix(pairs[1].view(np.uint64)) + pairs[0].astype(np.uint64))
            mine = mix(key) + words.text[start].astype(np.uint64)
            shared = wanted.take(np.searchsorted(wanted, mine), mode="clip") == mine if len(wanted) else mine != mine
            start, windows, key = start[shared], windows[shared], key[shared]
            text = words.text[start]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(text + row)),
                    pa.array(start - words.first[text]),
                    pa.array(windows),
                    pa.array(key.view(np.int64)),
                    pa.array([_content(words, a, n + window - 1) for a, n in zip(start.tolist(), windows.tolist())], pa.binary()),
                ],
                ["doc_id", "start", "windows", "key", "content"],
            )


def _fetch(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Word codes of the segments listed beside each text; another text with the same id has other words there."""
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            words = split_words(data, offsets, SPACED)
            listed = batch.column(2).slice(row, end - row)
            first = np.repeat(words.first[:-1], listed.value_lengths().to_numpy())
            place = pa.RecordBatch.from_struct_array(listed.flatten())
            start = first + place.column("start").to_numpy()
            size = place.column("windows").to_numpy() + window - 1
            found = [
                _content(words, a, n) == content
                for a, n, content in zip(start.tolist(), size.tolist(), place.column("content").to_pylist())
            ]
            codes = [words.code[a : a + n].tobytes() for a, n, same in zip(start.tolist(), size.tolist(), found) if same]
            owner = batch.column(0).take(pa.array(np.repeat(np.arange(row, end), listed.value_lengths().to_numpy())))
            place = place.append_column("owner", owner).filter(pa.array(found, pa.bool_()))
            yield place.select(["owner", "key", "crowded", "content"]).append_column("words", pa.array(codes, pa.binary()))


def repeated_windows(segments: list[np.ndarray], owner: np.ndarray, window: int) -> list[np.ndarray]:
    """For each segment, whether each of its windows also occurs in one with a smaller owner."""
    size = np.array([len(x) for x in segments])
    _, symbol = np.unique(np.concatenate(segments), return_inverse=True)
    first = np.cumsum(size + 1) - size - 1
    text = np.zeros(size.sum() + len(size), np.int64)  # zero ends a segment
    inside = np.ones(len(text), bool)
    inside[first + size] = False
    text[inside] = symbol + 1
    index = FmIndex(text, context=max(16, window))
    count = size - window + 1
    segment = np.repeat(np.arange(len(size)), count)
    start = np.arange(len(segment)) - np.repeat(np.cumsum(count) - count, count) + first[segment]
    alive = np.arange(len(start))
    symbols = text[start + window - 1]
    low, high = index.first[symbols], index.first[symbols + 1]
    for i in range(window - 2, -1, -1):
        low, high = index.extend(text[start[alive] + i], low, high)
        several = high - low > 1
        alive, low, high = alive[several], low[several], high[several]
    found = np.zeros(len(start), bool)
    if len(alive):
        by_suffix = np.append(np.repeat(owner, size + 1)[index.order], np.iinfo(np.int64).max)
        begin, which = np.unique(low, return_inverse=True)
        end = np.zeros(len(begin), np.int64)
        end[which] = high
        smallest = np.minimum.reduceat(by_suffix, np.column_stack((begin, end)).ravel())[::2]
        found[alive] = smallest[which] < owner[segment[alive]]
    return np.split(found, np.cumsum(count)[:-1])


def _search(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows in the shard's segments that a smaller owner has too."""
    shard = [batch for batch in batches if batch.num_rows]
    if shard:
        table = pa.Table.from_batches(shard)
        segments = [np.frombuffer(x, np.uint64) for x in table.column("words").to_pylist()]
        found = repeated_windows(segments, table.column("owner").to_numpy(), window)
        size = np.array([len(x) + 1 for x in found])
        change = np.diff(np.concatenate([np.append(x, False) for x in found]).astype(np.int8), prepend=0)
        begin, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        first = np.cumsum(size) - size
        segment = np.searchsorted(first, begin, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [
                table.column("content").combine_chunks().take(pa.array(segment)),
                pa.array(begin - first[segment]),
                pa.array(end - begin),
            ],
            ["content", "first", "count"],
        )


def _remove(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            words = split_words(data, offsets, SPACED)
            listed = batch.column(2).slice(row, end - row)
            runs = listed.flatten()
            at = runs.field("start").to_numpy() + np.repeat(words.first[:-1], listed.value_lengths().to_numpy())
            change = np.zeros(len(words.code) + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + runs.field("count").to_numpy() + window - 1, -1)
            kept = np.cumsum(change)[:-1] == 0
            raw, text = data.tobytes(), words.text[kept]
            pieces = [raw[a:b] for a, b in zip(words.start[kept].tolist(), words.end[kept].tolist())]
            ends = np.searchsorted(text, np.arange(end - row + 1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, end - row),
                    pa.array([b" ".join(pieces[a:b]).decode() for a, b in zip(ends[:-1], ends[1:])], pa.string()),
                    pa.array(words.count),
                    pa.array(words.count - np.diff(ends)),
                ],
                ["doc_id", "text", "n_words", "n_removed"],
            )


def _single_windows(segments: DataFrame, window: int) -> DataFrame:
    """Windows of ``segments`` that one with a smaller owner has too, matched one by one.

    A phrase that very many texts continue differently gives all those segments
    one key, too many for one index.
    """
    code_bytes = np.dtype(np.uint64).itemsize
    count = F.length("words") / code_bytes - window
    windows = stored(
        segments.select("owner", "content", "words", F.explode(F.sequence(F.lit(0).cast("bigint"), count.cast("bigint"))).alias("first"))
        .withColumn("words", F.substring("words", (F.col("first") * code_bytes + 1).cast("int"), F.lit(window * code_bytes)))
        .select("owner", "content", "first", F.unhex(F.md5("words")).alias("words")),
        "windows",
    )
    smallest = windows.groupBy("words").agg(F.min("owner").alias("smallest"), F.max("owner").alias("largest"))
    return (
        windows.join(smallest.where("smallest < largest"), "words")
        .where("smallest < owner")
        .select("content", "first", F.lit(1).cast("bigint").alias("count"))
    )


def _removed_runs(segments: DataFrame, contents: DataFrame, runs: DataFrame) -> DataFrame:
    """``doc_id`` and ``runs`` (``start`` and ``count`` of windows) to remove, one row for each segment at most.

    All windows of a copy go. The document that a segment was searched for loses
    the windows in ``runs``, which are gathered first, so they never multiply with copies.
    """
    owners = contents.select("content", F.col("doc_id").alias("owner"), "last")
    copies = segments.join(owners.where("owner < last"), "content").where("doc_id <> owner")
    found = runs.groupBy("content").agg(F.collect_list(F.struct("first", "count")).alias("found"))
    searched = found.join(owners, "content").select("content", F.col("owner").alias("doc_id"), "found")
    shifted = F.transform("found", lambda run: F.struct((F.col("start") + run["first"]).alias("start"), run["count"].alias("count")))
    return copies.select("doc_id", F.array(F.struct("start", F.col("windows").alias("count"))).alias("runs")).unionByName(
        segments.join(searched, ["doc_id", "content"]).select("doc_id", shifted.alias("runs"))
    )


def drop_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove passages of ``window`` words or more that a document with a smaller id has too.

    ``documents`` needs ``doc_id`` (a whole number) and ``text``; other columns
    are ignored. Words are runs without ASCII white space. Returns ``doc_id``,
    ``text`` (the words left, joined by single spaces), ``n_words`` and
    ``n_removed`` for every row. What repeats is judged on the input, not on what
    is left. Null texts and texts of fewer words lose nothing; nor do rows
    without an id, and they take nothing from others.

    Windows are dealt to shards by the smallest code of their shingles, so equal
    windows meet in one shard and each is searched in that shard only. Windows
    whose key occurs in one document are left out. Equal segments are indexed
    once, for the smallest id; in every other document all of the segment
    repeats. So words move once for each different segment, and digests and places
    for the rest. Each shard's FM-index then searches its segments' windows. Where
    very many different segments share a key, their windows are matched one by one.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    usable = texts.where("doc_id IS NOT NULL")
    keys = usable.mapInArrow(lambda batches: _keys(batches, window), "doc_id bigint, key bigint")
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    wanted = stored(
        keys.join(shared.select("key"), "key", "left_semi").groupBy("doc_id").agg(F.collect_set("key").alias("keys")), "keys"
    )
    segments = stored(
        usable.join(wanted, "doc_id")
        .select("doc_id", "text", "keys")
        .mapInArrow(
            lambda batches: _cut(batches, window), "doc_id bigint, start bigint, windows bigint, key bigint, content binary"
        ),
        "segments",
    )
    contents = stored(
        segments.groupBy("content")
        .agg(F.min(F.struct("doc_id", "start", "windows", "key")).alias("first"), F.max("doc_id").alias("last"))
        .select("content", "first.*", "last"),
        "contents",
    )
    several = contents.groupBy("key").agg(F.count("*").alias("segments")).where("segments > 1")
    place = F.struct("start", "windows", "key", "content", (F.col("segments") > SEGMENTS_PER_KEY).alias("crowded"))
    places = contents.join(several, "key").groupBy("doc_id").agg(F.collect_list(place).alias("places"))
    searched = stored(
        usable.join(places, "doc_id")
        .select("doc_id", "text", "places")
        .mapInArrow(
            lambda batches: _fetch(batches, window), "owner bigint, key bigint, crowded boolean, content binary, words binary"
        ),
        "words",
    )
    shards = max(1, -(-searched.count() // SEGMENTS_PER_SHARD))
    indexed = (
        searched.where("NOT crowded")
        .select("key", "owner", "content", "words")
        .repartition(shards, "key")
        .mapInArrow(lambda batches: _search(batches, window), "content binary, first bigint, count bigint")
    )
    runs = stored(indexed.unionByName(_single_windows(searched.where("crowded"), window)), "runs")

    removed = _removed_runs(segments, contents, runs).groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    none = F.array().cast("array<struct<start:bigint,count:bigint>>")
    return (
        texts.join(removed, "doc_id", "left")
        .select("doc_id", "text", F.coalesce("runs", none).alias("runs"))
        .mapInArrow(lambda batches: _remove(batches, window), "doc_id bigint, text string, n_words bigint, n_removed bigint")
    )
