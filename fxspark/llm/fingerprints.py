"""Near-duplicate documents by SimHash fingerprints, compared exactly tile by tile."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.llm.components import connected_components
from fxspark.llm.storage import stored
from fxspark.llm.words import SPACED_LOWER, split_words, starts_of_windows, text_slices

SEED = 42
BITS = 64
#: Fingerprints of a tile, on average at most.
TILE_ROWS = 1024
#: A tile holds fingerprints with the same number of ones in each of so many parts.
PARTS = 4
#: Hashes whose bits are counted at once, 64 bytes each.
HASHES_AT_ONCE = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number (ascending) and hash of every shingle, first of long texts, then of short ones."""
    words = split_words(data, offsets, SPACED_LOWER)
    space = SPACED_LOWER.separators[data]
    keep = ~space
    keep[1:] |= ~space[:-1]
    # One space after each word, whatever stood there.
    joined = np.where(space, np.uint8(0x20), _LOWER[data])[keep].tobytes()
    place = np.cumsum(keep)
    start, end = place[words.start] - 1, place[words.end - 1]
    at = starts_of_windows(words, size)
    short = np.flatnonzero((words.count > 0) & (words.count < size))
    for owner, first, last in (
        (words.text[at], at, at + size - 1),
        (short, words.first[short], words.first[short + 1] - 1),
    ):
        ranges = zip(start[first].tolist(), end[last].tolist())
        yield owner, np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in ranges), np.uint64, len(first))


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            ones = np.zeros((end - row, BITS), np.int64)
            total = np.zeros(end - row, np.int64)
            for owner, hashes in _shingle_hashes(data, offsets, shingle_words):
                total += np.bincount(owner, minlength=end - row)
                for at in range(0, len(hashes), HASHES_AT_ONCE):
                    some, of = hashes[at : at + HASHES_AT_ONCE], owner[at : at + HASHES_AT_ONCE]
                    bits = np.unpackbits(some.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
                    first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
                    ones[of[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int32)
            packed = np.packbits(2 * ones > total[:, None], axis=1).view(">i8").ravel().astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(packed)], ["doc_id", "print"])


def _spanning_links(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever fingerprints within ``radius`` bits connect, at most one for each fingerprint."""
    left, right = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= radius)
    nodes, number = np.unique(np.concatenate((a[left], b[right])), return_inverse=True)
    left, right = number[: len(left)], number[len(left) :]
    label = np.arange(len(nodes))
    while True:
        lowest = np.minimum(label[left], label[right])
        after = label.copy()
        np.minimum.at(after, left, lowest)
        np.minimum.at(after, right, lowest)
        if (after == label).all():
            linked = np.flatnonzero(label != np.arange(len(nodes)))
            return nodes[linked], nodes[label[linked]]
        label = after


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (batch.column(i) for i in (0, 1))
        a_at, b_at = (np.append(0, np.cumsum(x.value_lengths().to_numpy())) for x in (a, b))
        a, b = (x.flatten().to_numpy().view(np.uint64) for x in (a, b))
        links = [
            _spanning_links(a[a_at[i] : a_at[i + 1]], b[b_at[i] : b_at[i + 1]], radius) for i in range(batch.num_rows)
        ]
        u, v = (np.concatenate([x[side] for x in links] or [np.zeros(0, np.uint64)]).view(np.int64) for side in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])


def _cell(fingerprint: str) -> Column:
    """The number of ones in each part of a fingerprint, as digits to base 32 with room for a radius on both sides."""
    width = BITS // PARTS
    digits = [
        F.bit_count(F.shiftrightunsigned(fingerprint, width * i).bitwiseAND(F.lit((1 << width) - 1))) * 32**i
        for i in range(PARTS)
    ]
    return sum(digits[1:], digits[0])


def _near_cells(radius: int) -> list[int]:
    """Steps to the cells whose counts differ by ``radius`` in all or less, one of each opposite two."""
    steps = range(-radius, radius + 1)
    near = [x for x in itertools.product(steps, repeat=PARTS) if sum(map(abs, x)) <= radius]
    return sorted({abs(sum(d * 32**i for i, d in enumerate(x))) for x in near})


def linked_fingerprints(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (u, v) that connect all distinct fingerprints differing in at most ``radius`` bits.

    ``fingerprints`` has one bigint column, ``print``, without repeats. Tiles
    hold fingerprints with equal population counts, counted in four parts. Two
    fingerprints differ in no fewer bits than their counts do, so tile pairs
    whose counts differ by more than the radius are skipped; all others are
    compared by exclusive-or and bit counts. A tile pair returns a spanning
    forest of its links, so a thousand near-copies cost a thousand links.
    """
    cells = fingerprints.select("print", _cell("print").alias("cell"))
    split = cells.groupBy("cell").agg(F.ceil(F.count("*") / TILE_ROWS).alias("blocks"))
    tiles = stored(
        cells.join(split, "cell")
        .withColumn("block", F.pmod(F.xxhash64("print"), "blocks"))
        .groupBy("cell", "block")
        .agg(F.collect_list("print").alias("prints")),
        "tiles",
    )
    near = F.explode(F.array(*[F.lit(step) for step in _near_cells(radius)]))
    a = tiles.select(F.col("cell").alias("a_cell"), F.col("block").alias("a_block"), near.alias("step"))
    b = tiles.select(F.col("cell").alias("b_cell"), F.col("block").alias("b_block"))
    pairs = a.join(b, F.col("a_cell") + F.col("step") == F.col("b_cell")).where("step > 0 OR a_block <= b_block")
    spark = fingerprints.sparkSession
    # Comparing costs far more than these few bytes suggest, so the number of tasks is set.
    dealt = stored(pairs.drop("step"), "tile-pairs").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (
        dealt.join(tiles.toDF("a_cell", "a_block", "a"), ["a_cell", "a_block"])
        .join(tiles.toDF("b_cell", "b_block", "b"), ["b_cell", "b_block"])
        .select("a", "b")
        .mapInArrow(lambda batches: _compare(batches, radius), "u bigint, v bigint")
    )


def similar_fingerprints(documents: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in few bits, directly or through others.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Words are runs without ASCII white space, with A-Z lower-cased. Every
    ``shingle_words``-word shingle, repeats included, is hashed with XXH64; a
    bit of the fingerprint is set if it is set in over half the hashes. A text
    with fewer words is one shingle. One without words, or null, has the
    fingerprint zero and links like any other. Returns ``doc_id``,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id`` (smallest
    linked id) for every row. Rows that share an id are judged each for itself;
    a row without an id has no component of its own, and lends none.
    """
    schema = documents.select("doc_id").schema.simpleString()[7:-1]
    prints = stored(
        documents.select("doc_id", "text").mapInArrow(
            lambda batches: _fingerprints(batches, shingle_words), f"{schema}, print bigint"
        ),
        "fingerprints",
    )
    classes = stored(
        prints.where("doc_id IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("smallest")), "classes"
    )
    linked = connected_components(linked_fingerprints(classes.select("print"), radius)).toDF("print", "label")
    labelled = classes.join(linked, "print", "left").withColumn("label", F.coalesce("label", "print"))
    components = labelled.groupBy("label").agg(F.min("smallest").alias("component_id"))
    found = labelled.join(components, "label").select("print", "component_id")
    return prints.join(found, "print", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
