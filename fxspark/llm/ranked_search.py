"""Ranked lexical search: the best documents for many queries by the Best Position Algorithm."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxspark.llm.storage import stored
from fxspark.llm.words import ALPHANUMERIC_LOWER, split_words, text_slices

#: Query terms answered in one pass over the documents; about 50 bytes each on the driver and in every task.
TERMS_PER_PASS = 500_000
#: Postings of an index shard, about 80 bytes each; a task holds one shard at a time.
SHARD_POSTINGS = 2_000_000
#: Entries read from each list before the first look at the threshold; later reads are twice as deep.
FIRST_DEPTH = 16


@dataclass(frozen=True)
class Queries:
    """Queries of one pass: the distinct terms of all, and the numbers of each query's terms."""

    ids: pa.Array
    terms: np.ndarray
    wanted: list[np.ndarray]


@dataclass(frozen=True)
class Scoring:
    """Term weights and corpus totals, in whole numbers."""

    weight: np.ndarray
    documents: int
    words: int

    def impacts(self, term: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What ``count`` occurrences of a term add to the score of a document of ``length`` terms."""
        size = 10 + 90 * length * self.documents // self.words
        return self.weight[term] * (1_000_000_000 * count // (1000 * count + 8 * size))


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, _, data, offsets in text_slices(batch.column(1)):
            words = split_words(data, offsets, ALPHANUMERIC_LOWER)
            ids = batch.column(0).take(pa.array(words.text + row))
            yield pa.RecordBatch.from_arrays([ids, pa.array(words.code.view(np.int64))], ["item_id", "term"])


def _passes(queries: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of bounded size."""
    schema = queries.select("item_id").schema.simpleString()[7:-1]
    terms = queries.select("item_id", "text").mapInArrow(_query_terms, f"{schema}, term bigint")
    asked = stored(terms.groupBy("item_id").agg(F.collect_set("term").alias("terms")), "queries")
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_PER_PASS)
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        lists = rows.column("terms").combine_chunks()
        codes, term = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)
        yield Queries(
            rows.column("item_id").combine_chunks(), codes, np.split(term, np.cumsum(lists.value_lengths().to_numpy())[:-1])
        )


def _postings(column: pa.Array, terms: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, term number and occurrences of the wanted terms, by row and term; and the terms of each row in all."""
    for row, _, data, offsets in text_slices(column):
        words = split_words(data, offsets, ALPHANUMERIC_LOWER)
        number = np.searchsorted(terms, words.code)
        wanted = terms.take(number, mode="clip") == words.code
        key, count = np.unique(words.text[wanted] * len(terms) + number[wanted], return_counts=True)
        yield key // len(terms) + row, key % len(terms), count, words.count


def _count(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents holding each term; as numbers -1 and -2, those with any term, and the terms of all."""
    total = np.zeros(len(terms) + 2, np.int64)
    for batch in batches:
        for _, term, _, length in _postings(batch.column(0), terms):
            total[:-2] += np.bincount(term, minlength=len(terms))
            total[-2:] += length.sum(), (length > 0).sum()
    number = np.append(np.arange(len(terms)), (-2, -1))
    yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(total)], ["term", "n"])


def _scoring(texts: DataFrame, terms: np.ndarray) -> Scoring:
    counts = texts.mapInArrow(lambda batches: _count(batches, terms), "term bigint, n bigint")
    rows = counts.groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(len(terms) + 2, np.int64)
    total[rows["term"].to_numpy(np.int64)] = rows["n"]
    documents, words = int(total[-1]), int(total[-2])
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * total[:-2] + 1))).astype(np.int64)
    return Scoring(weight, documents, words)


class Shard:
    """Postings of some documents, by document for direct access and as one list for each term, best first."""

    def __init__(self, doc_id: np.ndarray, document: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int):
        self.doc_id, self.term, self.impact = doc_id, term, impact
        self.first = np.searchsorted(document, np.arange(len(doc_id) + 1))
        order = np.lexsort((-impact, term))
        self.listed_document, self.listed_impact = document[order], impact[order]
        self.list_start = np.searchsorted(term[order], np.arange(terms + 1))
        self.position = np.empty(len(order), np.int64)
        self.position[order] = np.arange(len(order))

    def _read(self, documents: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of documents by direct access, and their positions in the lists."""
        size = self.first[documents + 1] - self.first[documents]
        owner = np.repeat(np.arange(len(documents)), size)
        at = np.arange(len(owner)) + np.repeat(self.first[documents] - np.cumsum(size) + size, size)
        mine = wanted[self.term[at]]
        score = np.zeros(len(documents), np.int64)
        np.add.at(score, owner[mine], self.impact[at[mine]])
        return score, self.position[at[mine]]

    def search(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents that score ``least`` or more, ties to smaller ids.

        The lists are read side by side. A document met in one is scored at once
        by direct access, which marks its positions in all lists as seen. A
        list's best position is the end of the unbroken run of seen entries from
        its top. A document not met yet lies below the best position of every
        list, so it scores no more than the entries there add up to. Reading
        stops when that is strictly below the k-th score: an equal score could
        still come with a smaller id.
        """
        wanted = np.zeros(len(self.list_start) - 1, bool)
        wanted[terms] = True
        top, end = self.list_start[terms], self.list_start[terms + 1]
        best = top.copy()
        seen = np.zeros(len(self.term), bool)
        known = np.zeros(len(self.doc_id), bool)
        found = score = np.zeros(0, np.int64)
        depth, step = 0, FIRST_DEPTH
        while True:
            read = [self.listed_document[a + depth : min(a + depth + step, b)] for a, b in zip(top, end)]
            met = np.unique(np.concatenate(read))
            met = met[~known[met]]
            known[met] = True
            scored, touched = self._read(met, wanted)
            seen[touched] = True
            found, score = np.append(found, met), np.append(score, scored)
            depth, step = depth + step, 2 * step
            bound = 0
            for i, stop in enumerate(end):
                run = seen[best[i] : stop]
                best[i] += len(run) if run.all() else np.argmin(run)
                bound += self.listed_impact[best[i]] if best[i] < stop else 0
            if len(score) >= k:
                least = max(least, np.partition(score, -k)[-k])
            if bound < least:
                good = score >= least
                return best_first(self.doc_id[found[good]], score[good], k)


def best_first(doc_id: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores and their documents, ties to smaller ids."""
    order = np.lexsort((doc_id, -score))[:k]
    return doc_id[order], score[order]


def _shards(batches: Iterator[pa.RecordBatch], terms: np.ndarray, scoring: Scoring) -> Iterator[Shard]:
    parts, ids, documents, postings = [], [], 0, 0

    def shard() -> Shard:
        document, term, impact = (np.concatenate(x) for x in zip(*parts))
        return Shard(np.concatenate(ids), document, term, impact, len(terms))

    for batch in batches:
        row = 0
        doc_id = batch.column(0).to_numpy()
        for document, term, count, length in _postings(batch.column(1), terms):
            impact = scoring.impacts(term, count, length[document - row])
            parts.append((document - row + documents, term, impact))
            ids.append(doc_id[row : row + len(length)])
            row, documents, postings = row + len(length), documents + len(length), postings + len(term)
            if postings >= SHARD_POSTINGS:
                yield shard()
                parts, ids, documents, postings = [], [], 0, 0
    if postings:
        yield shard()


def _rank(batches: Iterator[pa.RecordBatch], queries: Queries, scoring: Scoring, k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of each query among those of one task."""
    none = np.zeros(0, np.int64)
    top = [(none, none)] * len(queries.wanted)
    for shard in _shards(batches, queries.terms, scoring):
        for i, terms in enumerate(queries.wanted):
            doc_id, score = top[i]
            more = shard.search(terms, k, max(1, score[-1]) if len(score) == k else 1)
            top[i] = best_first(np.append(doc_id, more[0]), np.append(score, more[1]), k)
    query = np.repeat(np.arange(len(top)), [len(x) for x, _ in top])
    doc_id, score = (np.concatenate([none, *x]) for x in zip(*top))
    yield pa.RecordBatch.from_arrays(
        [queries.ids.take(pa.array(query)), pa.array(doc_id), pa.array(score)], ["item_id", "doc_id", "score"]
    )


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each query best, by a whole-number form of BM25.

    ``documents`` needs ``doc_id`` (a whole number) and ``text``, ``queries``
    ``item_id`` and ``text``; other columns are ignored. Terms are runs of
    letters, digits and non-ASCII characters, with A-Z lower-cased, and are
    compared by 64-bit codes. A query term counts once, however often the query
    has it. Weights, lengths and document counts are those of all documents.
    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, for scores
    above 0 only; ties go to the smaller id.

    Each task indexes its documents in shards of bounded size and searches them
    for all queries; the k best of each task are merged. Queries come in blocks
    of bounded size, one pass over the documents each.

    A null or empty text matches nothing. Documents without an id are left out,
    of the counts too. Rows that share a document id are ranked each for
    itself. Queries that share an id are one query with the terms of all.
    """
    rows = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")
    schema = queries.select("item_id").schema.simpleString()[7:-1]
    found = rows.sparkSession.createDataFrame([], f"{schema}, doc_id bigint, score bigint")
    for block in _passes(queries):
        scoring = _scoring(rows.select("text"), block.terms)

        def rank(batches: Iterator[pa.RecordBatch], block: Queries = block, scoring: Scoring = scoring):
            return _rank(batches, block, scoring, k)

        found = found.unionByName(rows.mapInArrow(rank, found.schema))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
