"""Near-duplicate documents by MinHash banding, checked on their full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.llm.components import connected_components
from fxspark.llm.storage import stored
from fxspark.llm.words import SPACED_LOWER, distinct_shingles, mix, split_words, text_slices

BANDS = 30
ROWS_PER_BAND = 5
#: A pair's estimated similarity may be this far below the threshold: seven standard errors.
ESTIMATE_MARGIN = 0.2
#: So many sets or fewer, with a bucket or a rare shingle in common, are compared pair by pair.
FEW = 8

_RANDOM = np.random.Generator(np.random.PCG64(20240611))
_FACTORS = _RANDOM.integers(0, 2**63, BANDS * ROWS_PER_BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**63, BANDS * ROWS_PER_BAND, dtype=np.uint64)


def _minima(code: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The smallest value of every universal hash over each set (none may be empty)."""
    out = np.empty((len(first), len(_FACTORS)), np.uint64)
    hashed = np.empty_like(code)
    for i, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
        np.multiply(code, factor, out=hashed)
        np.add(hashed, offset, out=hashed)
        out[:, i] = np.minimum.reduceat(hashed, first)
    return out


def _profiles(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            code, first = distinct_shingles(split_words(data, offsets, SPACED_LOWER), shingle_words)
            size = np.diff(first)
            full = np.flatnonzero(size)
            sums = np.zeros((2, len(size)), np.uint64)
            signature = np.zeros((len(size), len(_FACTORS)), np.uint8)
            bands = np.zeros((len(size), BANDS), np.uint64)
            if len(full):
                sums[0, full] = np.add.reduceat(code, first[full])
                sums[1, full] = np.add.reduceat(mix(code), first[full])
                minima = _minima(code, first[full])
                signature[full] = (minima >> np.uint64(56)).astype(np.uint8) ^ minima.astype(np.uint8)
                band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS))
                for i in range(ROWS_PER_BAND):
                    band = mix(band * _FACTORS[0] + minima[:, i::ROWS_PER_BAND])
                bands[full] = band
            n = len(_FACTORS)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, end - row),
                    pa.array(size),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    pa.Array.from_buffers(
                        pa.binary(),
                        len(size),
                        [None, pa.py_buffer(np.arange(0, n * len(size) + 1, n, np.int32)), pa.py_buffer(signature)],
                    ),
                    pa.ListArray.from_arrays(
                        np.arange(0, BANDS * len(size) + 1, BANDS, np.int32), pa.array(bands.view(np.int64).ravel())
                    ),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            code, first = distinct_shingles(split_words(data, offsets, SPACED_LOWER), shingle_words)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, end - row),
                    pa.ListArray.from_arrays(first.astype(np.int32), pa.array(code.view(np.int64))),
                ],
                ["doc_id", "shingles"],
            )


def _alike(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose signatures agree in at least a share ``least`` of their places."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8) for i in (2, 3))
        same = (a.reshape(batch.num_rows, -1) == b.reshape(batch.num_rows, -1)).mean(axis=1)
        yield batch.select([0, 1]).filter(pa.array(same >= least))


def _verified(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) whose full sets share at least ``percent`` per cent of their union."""
    pairs = stored(pairs, "pairs")
    signed = pairs.join(signatures.toDF("u", "sign_u"), "u").join(signatures.toDF("v", "sign_v"), "v")
    likely = stored(
        signed.select("u", "v", "sign_u", "sign_v").mapInArrow(
            lambda batches: _alike(batches, percent / 100 - ESTIMATE_MARGIN), pairs.select("u", "v").schema
        ),
        "likely",
    )

    def side(name: str) -> DataFrame:
        return sets.toDF(name, f"set_{name}").join(likely.select(name), name, "left_semi")

    common = F.size(F.array_intersect("set_u", "set_v"))
    return (
        likely.join(side("u"), "u")
        .join(side("v"), "v")
        .select("u", "v", common.alias("common"), (F.size("set_u") + F.size("set_v")).alias("total"))
        .where(F.col("common") * 100 >= percent * (F.col("total") - F.col("common")))
        .select("u", "v")
    )


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """Shingles that ``FEW`` sets or fewer have: ``member``, its set size ``n``, ``shingle`` and how many ``sets``."""
    shingles = sets.select(F.col("doc_id").alias("member"), F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    rare = shingles.groupBy("shingle").agg(F.count("*").alias("sets")).where(F.col("sets") <= FEW)
    return shingles.join(rare, "shingle")


def _pairs_by_rare_shingle(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) that may be alike and have a rare shingle in common.

    At most ``100 - percent`` per cent of a set are missing in one alike to it. So
    the rarest shingle of both is among so many, and one more, of each.
    """
    place = F.row_number().over(Window.partitionBy("member").orderBy("sets", "shingle"))
    leading = rare.withColumn("place", place).where((F.col("place") - 1) * 100 <= (100 - percent) * F.col("n"))
    leading = stored(leading.where("sets > 1").select("member", "shingle"), "leading")
    pairs = leading.alias("a").join(leading.alias("b"), F.expr("a.shingle = b.shingle AND a.member > b.member"))
    return pairs.select(F.col("a.member").alias("u"), F.col("b.member").alias("v")).distinct()


def _overlaps(pairs: DataFrame, cores: DataFrame) -> DataFrame:
    """Pairs (u, v) with the ``overlap`` of their cores and their sets' ``total`` size."""
    pairs = stored(pairs.distinct(), "pairs")

    def side(name: str) -> DataFrame:
        return cores.toDF(name, f"n_{name}", f"core_{name}").join(pairs.select(name), name, "left_semi")

    return (
        pairs.join(side("u"), "u")
        .join(side("v"), "v")
        .select("u", "v", F.size(F.array_intersect("core_u", "core_v")).alias("overlap"), F.expr("n_u + n_v").alias("total"))
    )


def _alike_enough(percent: int, overlap: str, total: str) -> str:
    return f"{100 + percent} * ({overlap}) >= {percent} * ({total})"


def _unsettled(members: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Members that could still link with a member of another component in their bucket.

    ``inside`` and ``outside`` count the shingles of a core that the bucket's leader
    has and lacks; two cores share at most the smaller of each. Every bucket is
    summed up by steps of both counts: of each, the smallest sets of two
    components, one of which is always another than the member's own.
    """
    members = members.drop("label").join(labels.toDF("member", "label"), "member", "left")
    members = members.withColumn("label", F.coalesce("label", "member"))
    steps = members.select(
        "bucket",
        F.floor(F.log1p(F.col("inside").cast("double")) * 100).alias("i"),
        F.floor(F.log1p(F.col("outside").cast("double")) * 10).alias("o"),
        "label",
        "n",
    )
    smallest = steps.groupBy("bucket", "i", "o", "label").agg(F.min("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("bucket", "i", "o").orderBy("n"))
    best = smallest.withColumn("place", place).where("place <= 2").select(
        "bucket",
        "label",
        "n",
        F.floor(F.expm1((F.col("i") + 1) / 100) + 1e-6).alias("inside"),
        F.floor(F.expm1((F.col("o") + 1) / 10) + 1e-6).alias("outside"),
    )
    return members.alias("a").join(best.alias("b"), F.expr(_may_link(percent)), "left_semi")


def _may_link(percent: int) -> str:
    """Whether members ``a`` and ``b`` of a bucket may be alike and are not connected yet."""
    overlap = "least(a.inside, b.inside) + least(a.outside, b.outside)"
    return f"a.bucket = b.bucket AND a.label <> b.label AND {_alike_enough(percent, overlap, 'a.n + b.n')}"


def _links_in_crowds(crowded: DataFrame, cores: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Connect the members of large buckets, given the components known so far.

    ``crowded`` has ``bucket`` and ``member``; ``cores`` the shingles of each member
    that are not rare. Returns the components, as ``connected_components`` does.
    """
    share = F.struct(F.size("core") / F.col("n"), -F.col("member"))
    leaders = crowded.join(cores, "member").groupBy("bucket").agg(F.max_by("member", share).alias("leader"))
    crowded = stored(crowded.join(leaders, "bucket").where("member <> leader"), "crowded")
    overlaps = stored(_overlaps(crowded.select(F.col("member").alias("u"), F.col("leader").alias("v")), cores), "overlaps")
    links = overlaps.where(_alike_enough(percent, "overlap", "total")).select("u", "v")
    labels = connected_components(links.unionByName(labels.toDF("u", "v")))
    members = (
        crowded.join(overlaps.select(F.col("u").alias("member"), F.col("v").alias("leader"), "overlap"), ["member", "leader"])
        .join(cores.select("member", "n", F.size("core").alias("core")), "member")
        .select("bucket", "member", "n", F.col("overlap").alias("inside"), F.expr("core - overlap").alias("outside"))
        .withColumn("label", F.col("member"))
    )
    members = stored(_unsettled(members, labels, percent), "unsettled")
    pivots = FEW
    while not members.isEmpty():
        counts = members.groupBy("bucket", "label").agg(F.count("*").alias("members"), F.min("member").alias("first"))
        largest = counts.groupBy("bucket").agg(F.max_by("label", F.struct("members", "label")).alias("largest"))
        others = counts.join(largest, "bucket").where("label <> largest").groupBy("bucket", "largest")
        buckets = others.agg(F.sum("members").alias("others"), F.min("first").alias("first"))
        chance = F.pmod(F.xxhash64("member", F.lit(pivots)), F.lit(1 << 30)) / float(1 << 30)
        pivot = (F.col("label") != F.col("largest")) & (
            (F.col("member") == F.col("first")) | (chance * F.col("others") < pivots)
        )
        marked = members.join(buckets, "bucket").withColumn("pivot", pivot).drop("largest", "others", "first")
        marked = stored(marked, "pivots")
        pairs = marked.alias("a").join(marked.where("pivot").alias("b"), F.expr(_may_link(percent)))
        pairs = pairs.select(F.greatest("a.member", "b.member").alias("u"), F.least("a.member", "b.member").alias("v"))
        links = _overlaps(pairs, cores).where(_alike_enough(percent, "overlap", "total")).select("u", "v")
        labels = connected_components(links.unionByName(labels.toDF("u", "v")))
        members = stored(_unsettled(marked.where("NOT pivot").drop("pivot"), labels, percent), "unsettled")
        pivots *= FEW
    return labels


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are alike, directly or through others.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Words are runs without ASCII white space, with A-Z lower-cased. Two
    documents are linked if their distinct ``shingle_words``-word shingles
    overlap in at least ``percent`` per cent of their union. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest linked id) and ``kept`` (whether
    it is the document's own) for every row.

    Equal sets are one class, so exact copies cost one comparison at most.
    Classes that share a band of MinHash minima are candidates. In a bucket of a
    few, all are compared, and so are sets in larger buckets that share a rare
    shingle. No other pair has more in common than their cores, the shingles that
    are not rare. In each large bucket the set with the largest share of core, which
    most copies resemble, leads: all others are compared with it. What each has in
    common with the leader also tells which of the sets left over cannot be alike.
    Only buckets that still hold several components which could link go on: some
    members outside the largest component become pivots, more in each round. So
    every candidate pair is compared, ruled out or already connected, and a bucket
    of thousands of copies costs about one comparison for each.

    A null or empty text has no shingles and links with nothing. A text shorter
    than a shingle is one shingle. Rows that share an id are one node. A row
    without an id links with nothing and is kept.
    """
    schema = documents.select("doc_id").schema.simpleString()[7:-1]
    texts = documents.select("doc_id", "text")
    profiles = stored(
        texts.mapInArrow(
            lambda batches: _profiles(batches, shingle_words),
            f"{schema}, n_shingles bigint, set_a bigint, set_b bigint, signature binary, bands array<bigint>",
        ),
        "profiles",
    )
    same_set = ["set_a", "set_b", "n_shingles"]
    linkable = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(
        linkable.groupBy(*same_set).agg(
            F.min("doc_id").alias("member"), F.first("signature").alias("signature"), F.first("bands").alias("bands")
        ),
        "classes",
    )
    entries = classes.select("member", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("sets")).where("sets > 1")
    entries = stored(entries.join(shared, "bucket"), "buckets")
    candidates = entries.select(F.col("member").alias("doc_id")).distinct()
    signatures = classes.select("member", "signature")
    sets = stored(
        texts.join(candidates, "doc_id", "left_semi").mapInArrow(
            lambda batches: _sets(batches, shingle_words), f"{schema}, shingles array<bigint>"
        ),
        "shingles",
    )

    crowded = entries.where(F.col("sets") > FEW).select("bucket", "member")
    in_crowd = crowded.select(F.col("member").alias("doc_id")).distinct()
    rare = stored(_rare_shingles(sets.join(in_crowd, "doc_id", "left_semi")), "rare")

    few = entries.where(F.col("sets") <= FEW)
    pairs = few.alias("a").join(few.alias("b"), F.expr("a.bucket = b.bucket AND a.member > b.member"))
    pairs = pairs.select(F.col("a.member").alias("u"), F.col("b.member").alias("v"))
    pairs = pairs.unionByName(_pairs_by_rare_shingle(rare, percent)).distinct()
    labels = connected_components(_verified(pairs, signatures, sets, percent))

    rare_of = rare.groupBy("member").agg(F.collect_list("shingle").alias("rare"))
    cores = stored(
        sets.toDF("member", "shingles")
        .join(in_crowd.toDF("member"), "member", "left_semi")
        .join(rare_of, "member", "left")
        .select(
            "member",
            F.size("shingles").alias("n"),
            F.array_except("shingles", F.coalesce("rare", F.array().cast("array<bigint>"))).alias("core"),
        ),
        "cores",
    )
    labels = _links_in_crowds(crowded, cores, labels, percent).toDF("member", "label")

    component = F.coalesce("label", "member", "doc_id")
    return (
        profiles.select("doc_id", *same_set)
        .join(classes.select(*same_set, "member"), same_set, "left")
        .join(labels, "member", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
            F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
        )
    )
