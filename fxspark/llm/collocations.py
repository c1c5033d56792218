"""Phrases whose words occur together more often than by chance, counted in HAT-tries."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.llm.storage import stored
from fxspark.llm.words import SPACED_LOWER, WordRule, byte_range_codes, split_words, text_slices

LONGEST = 5
#: Phrases that a hash container holds before it bursts.
CONTAINER_PHRASES = 65_536
#: Phrases a task keeps in memory, about 150 bytes each; beyond that it spills subtrees.
TRIE_PHRASES = 1_000_000
#: Bits of the filter that rules out rare phrases; 8 MB on the driver and in every task at any corpus size.
FILTER_BITS = 1 << 26
#: Parts in which each language is ranked before the best of all parts are merged.
RANKING_PARTS = 64

_BREAKS = [*b".,;:!?", *range(0x0A, 0x0E)]
_is_break = np.zeros(256, bool)
_is_break[_BREAKS] = True
_between = _is_break.copy()
_between[[0x20, 0x09]] = True
#: Words are runs without space, tab and marks that end a piece of text, with A-Z lower-cased.
PHRASE_WORDS = WordRule(_between, SPACED_LOWER.codes)
_LOWER = bytes(b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else b for b in range(256))


#: Phrases of a record batch, at least.
_BATCH_ROWS = 50_000


class PhraseTrie:
    """Counts phrases of one length, given as rows of word ids.

    A HAT-trie: inner nodes branch on one byte of the word ids, first byte
    first, and leaves are hash containers. One that grows too large bursts into
    a node with a container for each value of its next byte, so nodes stay few
    and most phrases are counted in bulk. When memory is short, the largest
    subtrees leave whole, as sorted runs.
    """

    def __init__(self, size: int, container: int = CONTAINER_PHRASES, depth: int = 0):
        self.size, self.container, self.depth = size, container, depth
        self.counts: Counter[bytes] = Counter()
        self.children: list[PhraseTrie] | None = None

    def __len__(self) -> int:
        return len(self.counts) if self.children is None else sum(map(len, self.children))

    def add(self, phrases: np.ndarray) -> None:
        """Count phrases, given as rows of ``8 * size`` bytes."""
        if self.children is None:
            self.counts.update(np.ascontiguousarray(phrases).view(f"V{phrases.shape[1]}").ravel().tolist())
            if len(self.counts) > self.container and self.depth < phrases.shape[1]:
                self._burst()
            return
        order = np.argsort(phrases[:, self.depth], kind="stable")
        phrases = phrases[order]
        ends = np.searchsorted(phrases[:, self.depth], np.arange(257))
        for byte in np.flatnonzero(np.diff(ends)):
            self.children[byte].add(phrases[ends[byte] : ends[byte + 1]])

    def _burst(self) -> None:
        self.children = [PhraseTrie(self.size, self.container, self.depth + 1) for _ in range(256)]
        for phrase, n in self.counts.items():
            self.children[phrase[self.depth]].counts[phrase] = n
        self.counts = Counter()

    def spill(self, leave: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out subtrees, largest first, until at most ``leave`` phrases are left: sorted phrases and their counts."""
        held = len(self)
        parts = [self] if self.children is None else sorted(self.children, key=len, reverse=True)
        for part in parts:
            if held <= leave:
                return
            held -= len(part)
            yield from part._run()

    def _run(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.counts:
            phrases = np.frombuffer(b"".join(self.counts), ">u8").astype(np.uint64).reshape(-1, self.size)
            order = np.lexsort(phrases.T[::-1])
            yield phrases[order], np.fromiter(self.counts.values(), np.int64, len(phrases))[order]
        for child in self.children or ():
            yield from child._run()
        self.counts, self.children = Counter(), None


def _slots(codes: np.ndarray) -> np.ndarray:
    """The filter bit of each phrase of one or two words, given as a row of word ids."""
    return ((codes[:, 0] >> np.uint64(3)) ^ (codes[:, -1] >> np.uint64(20))).astype(np.int64) % FILTER_BITS


def _filter_of(phrases: DataFrame) -> np.ndarray:
    """A bit map that holds every given phrase of one or two words, and by chance a few others."""
    first, last = F.element_at("words", 1), F.element_at("words", -1)
    slot = F.shiftrightunsigned(first, 3).bitwiseXOR(F.shiftrightunsigned(last, 20)) % FILTER_BITS
    slots = phrases.select(slot.alias("slot"))
    bit = F.expr("shiftleft(1L, int(slot % 64))")
    rows = slots.groupBy(F.expr("slot div 64").alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[rows["at"].to_numpy(np.int64)] = rows["bits"]
    return bits.view(np.uint64)


def _held(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 6] >> (slots & 63).astype(np.uint64)) & np.uint64(1) != 0


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Languages, words, language of each word, and a number for the piece of text that holds it."""
    for row, end, data, offsets in text_slices(batch.column(0)):
        words = split_words(data, offsets, PHRASE_WORDS)
        lang = batch.column(1).slice(row, end - row).dictionary_encode()
        of = np.asarray(lang.indices)[words.text]
        marks = np.cumsum(_is_break[data])[words.start]
        new = (np.diff(marks, prepend=-1) != 0) | (np.diff(words.text, prepend=-1) != 0)
        yield lang.dictionary.to_pylist(), words, of, np.cumsum(new)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each language with their ids and occurrences, added up while memory allows."""
    counts: dict[str, Counter[bytes]] = {}
    for batch in batches:
        for langs, words, of, _ in _pieces(batch):
            data = words.data.tobytes().translate(_LOWER)
            for number, lang in enumerate(langs):
                mine = of == number
                ranges = zip(words.start[mine].tolist(), words.end[mine].tolist())
                counts.setdefault(lang, Counter()).update([data[a:b] for a, b in ranges])
            if sum(map(len, counts.values())) > TRIE_PHRASES:
                yield from map(_word_rows, counts, counts.values())
                counts = {}
    yield from map(_word_rows, counts, counts.values())


def _word_rows(lang: str, counts: Counter[bytes]) -> pa.RecordBatch:
    end = np.cumsum(np.fromiter(map(len, counts), np.int64, len(counts)))
    start = np.append(0, end)[:-1]
    ids = byte_range_codes(np.frombuffer(b"".join(counts), np.uint8), start, end)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([lang] * len(counts), pa.string()),
            pa.array(list(counts), pa.binary()).cast(pa.string()),
            pa.array(ids.view(np.int64)),
            pa.array(list(counts.values()), pa.int64()),
        ],
        ["lang", "word", "word_id", "n"],
    )


def _rows(lang: str, size: int, runs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Sorted runs as rows, many small ones in a batch."""
    held, rows = [], 0
    for run in itertools.chain(runs, [None]):
        if run is not None:
            held.append(run)
            rows += len(run[1])
        if held and (run is None or rows > _BATCH_ROWS):
            phrases, n = (np.concatenate(x) for x in zip(*held))
            at = np.arange(0, phrases.size + 1, size, np.int32)
            words = pa.ListArray.from_arrays(at, pa.array(phrases.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang], pa.string()).take(pa.array(np.zeros(len(n), np.int8))), words, pa.array(n)],
                ["lang", "words", "n"],
            )
            held, rows = [], 0


def _count_phrases(batches: Iterator[pa.RecordBatch], sizes: range, known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sorted runs of phrases whose words or, beyond pairs, neighbouring pairs all are in the filter."""
    tries: dict[tuple[str, int], PhraseTrie] = {}
    part = 1 if sizes[0] == 2 else 2
    for batch in batches:
        for langs, words, of, piece in _pieces(batch):
            if len(piece) < sizes[0]:
                continue
            parts = np.lib.stride_tricks.sliding_window_view(words.code, part)
            # Rare parts before each word: a phrase may hold none.
            rare = np.append(0, np.cumsum(~_held(known, _slots(parts))))
            for size in sizes:
                stop = len(piece) - size + 1
                if stop <= 0:
                    continue
                at = np.flatnonzero(
                    (piece[:stop] == piece[size - 1 :]) & (rare[:stop] == rare[size - part + 1 :][:stop])
                )
                codes = np.lib.stride_tricks.sliding_window_view(words.code, size)[at]
                for number, lang in enumerate(langs):
                    mine = codes[of[at] == number]
                    if len(mine):
                        phrases = mine.astype(">u8").view(np.uint8)
                        tries.setdefault((lang, size), PhraseTrie(size)).add(phrases)
            if sum(map(len, tries.values())) > TRIE_PHRASES:
                for (lang, size), trie in tries.items():
                    yield from _rows(lang, size, trie.spill(len(trie) // 2))
    for (lang, size), trie in tries.items():
        yield from _rows(lang, size, trie.spill())


def _frequent(texts: DataFrame, sizes: range, known: np.ndarray, least: int) -> DataFrame:
    """Phrases with ``least`` occurrences or more; the tries' runs are merged by ranges of beginnings."""
    runs = texts.mapInArrow(
        lambda batches: _count_phrases(batches, sizes, known), "lang string, words array<bigint>, n bigint"
    )
    merged = stored(runs, "runs").repartitionByRange("lang", "words").groupBy("lang", "words")
    return stored(merged.agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrases")


def association(a: str, n: str, left: str, right: str) -> Column:
    """``floor(1000 * a * n / (left * right))`` in exact arithmetic beyond 64 bits."""
    a, n, left, right = (f"CAST({x} AS DECIMAL(18,0))" for x in (a, n, left, right))
    return F.expr(f"({a} * {n} * 1000BD) div ({left} * {right})")


def collocations(documents: DataFrame, least: int = 100, limit: int = 2000) -> DataFrame:
    """The phrases of each language that hold together best.

    ``documents`` needs ``text`` and ``lang``; other columns are ignored. Texts
    are cut at ``. , ; : ! ?`` and line ends, and the pieces at spaces and tabs,
    with A-Z lower-cased. Phrases of two to five words that occur at least
    ``least`` times within pieces are candidates. A phrase is only as strong as
    its weakest cut: ``a`` occurrences against ``l`` of the part before the cut,
    ``r`` of the part after it and ``n`` words in all score
    ``1000 * a * n / (l * r)``, rounded down; ties go to the earlier cut. A
    phrase that never occurs outside a longer candidate is dropped.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n``
    and ``score`` for the first ``limit`` of each language, by score, then
    ``a``, then the phrase in byte order. A null ``lang`` counts as ``und``; a
    null or empty text has no words; repeated rows count each time.

    Three passes count words, pairs and longer phrases. No phrase is more
    frequent than its parts, so each pass skips whatever holds a rare part, by a
    filter of fixed size that may let some rare ones through.
    """
    texts = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counted = texts.mapInArrow(_count_words, "lang string, word string, word_id bigint, n bigint")
    words = stored(counted.groupBy("lang", "word", "word_id").agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    single = words.where(F.col("n") >= least).select("lang", F.array("word_id").alias("words"), "n")
    pairs = _frequent(texts, range(2, 3), _filter_of(single), least)
    longer = _frequent(texts, range(3, LONGEST + 1), _filter_of(pairs), least)
    phrases = stored(single.unionByName(pairs).unionByName(longer), "phrases")

    size = F.size("words")
    inner = F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1)))
    covered = longer.select("lang", inner.alias("words"), "n").distinct()
    cuts = (
        pairs.unionByName(longer)
        .join(covered, ["lang", "words", "n"], "left_anti")
        .select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
        .withColumn("left", F.slice("words", F.lit(1), F.col("k")))
        .withColumn("right", F.slice("words", F.col("k") + 1, size - F.col("k")))
    )
    scored = (
        cuts.join(phrases.toDF("lang", "left", "l"), ["lang", "left"])
        .join(phrases.toDF("lang", "right", "r"), ["lang", "right"])
        .join(totals, "lang")
        .withColumn("score", association("a", "total", "l", "r"))
        .groupBy("lang", "words", "a", F.col("total").alias("n"))
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "words", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    # Each language is ranked in parts first, so that none is sorted whole in one task.
    strongest = [F.desc("score"), F.desc("a")]
    part = F.pmod(F.xxhash64("words"), F.lit(RANKING_PARTS))
    best = scored.withColumn("part", part)
    for keys in (["lang", "part"], ["lang"]):
        place = F.rank().over(Window.partitionBy(*keys).orderBy(*strongest))
        best = best.withColumn("place", place).where(F.col("place") <= limit)
    best = stored(best.drop("part", "place"), "best")
    spelled = (
        best.select("lang", "words", F.posexplode("words").alias("at", "word_id"))
        .join(words.select("lang", "word_id", "word"), ["lang", "word_id"])
        .groupBy("lang", "words")
        .agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
        .select("lang", "words", F.array_join("spelled.word", " ").alias("phrase"))
    )
    order = Window.partitionBy("lang").orderBy(*strongest, "phrase")
    ranked = best.join(spelled, ["lang", "words"]).withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= limit).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
