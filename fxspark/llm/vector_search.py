"""Exact top-k inner-product search over integer vectors with MaxScore pruning."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxspark.llm.storage import stored

#: Vectors of a shard and queries of a block, on average; a task holds one of each.
SHARD_ROWS = 8192
BLOCK_QUERIES = 2048
#: Terms probed between two looks at which candidates still compete.
TERMS_AT_ONCE = 8


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Integer vectors as one row per component; short ones are padded with zeros."""
    column = column.combine_chunks()
    size = column.value_lengths().to_numpy()
    out = np.zeros((len(size), max(size, default=0)), np.float64)
    out[np.arange(out.shape[1]) < size[:, None]] = column.flatten().to_numpy()
    return np.ascontiguousarray(out.T)


def top_scores(shard: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int, bounds: tuple) -> np.ndarray:
    """Columns of ``shard`` with the ``k`` highest scores, best first, ties to smaller ids.

    A term is a component; ``bounds`` are its smallest and largest values in the
    shard. Terms that could lift a vector above the k-th score so far are
    essential and scored for all vectors. The others are probed, widest range
    first, for the vectors that can still reach that score.
    """
    low, high = np.minimum(query * bounds[0], query * bounds[1]), np.maximum(query * bounds[0], query * bounds[1])
    terms = np.argsort(low - high)
    query, low, high = query[terms], low[terms], high[terms]
    rest = np.append(np.cumsum(high[::-1])[::-1], 0)
    lead = terms[:TERMS_AT_ONCE]
    score = query[: len(lead)] @ shard[lead]
    mine = ids == own
    score[mine] = -np.inf
    seeds = np.argpartition(-score, k)[: k + 1] if len(ids) > k + 1 else np.arange(len(ids))
    seeds = seeds[~mine[seeds]]
    if not len(seeds):
        return seeds
    known = np.sort(query @ shard[terms][:, seeds])[::-1]
    threshold = known[k - 1] if len(known) >= k else -np.inf
    # Without essential terms, no vector could pass the threshold.
    essential = int(np.argmax(np.append(np.cumsum(np.append(0, low))[:-1] + rest[:-1] < threshold, True)))
    essential = max(essential, len(lead))
    if essential > len(lead):
        score += query[len(lead) : essential] @ shard[terms[len(lead) : essential]]
    alive = np.flatnonzero((score + rest[essential] >= threshold) & ~mine)
    score = score[alive]
    for at in range(essential, len(terms), TERMS_AT_ONCE):
        some = slice(at, at + TERMS_AT_ONCE)
        score = score + query[some] @ shard[np.ix_(terms[some], alive)]
        still = score + rest[min(at + TERMS_AT_ONCE, len(terms))] >= threshold
        alive, score = alive[still], score[still]
    return alive[np.lexsort((ids[alive], -score))[:k]]


def _search(key: tuple, shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    vectors, ids = _matrix(shard.column("vector")), shard.column("vec_id").to_numpy()
    queries, own = _matrix(block.column("vector")), block.column("vec_id").to_numpy()
    size = max(len(vectors), len(queries))
    vectors, queries = (np.pad(x, ((0, size - len(x)), (0, 0))) for x in (vectors, queries))
    found = [np.zeros((0, 3), np.int64)]
    if len(ids):
        bounds = vectors.min(axis=1), vectors.max(axis=1)
        for i, query_id in enumerate(own):
            best = top_scores(vectors, ids, queries[:, i], query_id, k, bounds)
            score = vectors[:, best].astype(np.int64).T @ queries[:, i].astype(np.int64)
            found.append(np.column_stack((np.full(len(best), query_id), ids[best], score)))
    rows = np.concatenate(found)
    return pa.table({"query_id": rows[:, 0], "vec_id": rows[:, 1], "score": rows[:, 2]})


def top_k(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """Each query's ``k`` vectors with the highest inner product, from all but itself.

    ``vectors`` needs ``vec_id`` and ``vector`` (array of whole numbers, below
    2^53 in every sum of products); ``is_query`` is the SQL condition on
    ``vec_id`` that selects the queries. Rows with a null id, a null vector or a
    null component take no part; missing components count as zero. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, and a query with fewer candidates gets them all.

    Vectors lie in shards and queries in blocks, both of bounded size. A task
    searches one shard for one block, and the shards' best are merged.
    """
    usable = "vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    vectors = stored(vectors.select("vec_id", F.col("vector").cast("array<bigint>").alias("vector")).where(usable), "vectors")
    queries = vectors.where(is_query)
    shards, blocks = (max(1, -(-x.count() // y)) for x, y in ((vectors, SHARD_ROWS), (queries, BLOCK_QUERIES)))
    place = F.xxhash64("vec_id")
    dealt = vectors.withColumn("shard", F.pmod(place, F.lit(shards))).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    asked = queries.withColumn("block", F.pmod(place, F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint")))
    )
    found = (
        dealt.groupBy("shard", "block")
        .cogroup(asked.groupBy("shard", "block"))
        .applyInArrow(lambda key, left, right: _search(key, left, right, k), "query_id bigint, vec_id bigint, score bigint")
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
