"""From raw documents to packed training sequences.

Each stage takes all documents that the one before kept, and writes its result
to the shared folder, so a lost executor or a failed stage repeats little work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.decontamination import find_benchmark_passages
from fxspark.llm.near_duplicates import near_duplicates
from fxspark.llm.packing import narrow_ids, pack, tokenised_pieces, widen_ids
from fxspark.llm.personal_data import find_personal_data, redact
from fxspark.llm.quality import select_documents
from fxspark.llm.storage import read_corpus, stored


def _wrapped(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and everything else in one column, safe from clashing names."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("present"), *others).alias("others"))


def _unwrapped(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[name if name in ("doc_id", "text") else f"others.`{name}`" for name in columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    kept = select_documents(_wrapped(docs), read_corpus(spark, sf_dir, "labels"))
    return _unwrapped(kept, docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies.

    Of rows that repeat an id and its text, one stays.
    """
    groups = stored(near_duplicates(docs).select("doc_id", "kept"), "groups")
    ids = groups.groupBy("doc_id").agg(F.every("kept").alias("kept"), F.count("*").alias("n"))
    # Stored, so that the planner knows how few they are and leaves the texts where they lie.
    special = stored(ids.where("NOT kept OR (n > 1 AND doc_id IS NOT NULL)"), "special-ids")
    repeated = stored(special.where("kept").select("doc_id"), "repeated-ids")
    once = docs.join(special, "doc_id", "left_anti")
    return once.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_benchmark_passages(_wrapped(docs), read_corpus(spark, sf_dir, "benchmark"))
    return _unwrapped(found.where(F.size("hit_words") == 0), docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and terms that give it away, by their kind."""
    return _unwrapped(redact(find_personal_data(_wrapped(docs))), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences.

    Only numbers are packed; the token ids meet their places at the end, by a
    number of their own, as document ids may be null or repeated.
    """
    pieces = narrow_ids(tokenised_pieces(docs)).withColumn("number", F.monotonically_increasing_id())
    pieces = stored(pieces, "pieces")
    return widen_ids(pack(pieces.drop("ids")).join(pieces.select("number", "ids"), "number").drop("number"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_documents),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder; returns the packed sequences.

    Each row is a piece of a document: its token ids (``ids``, unsigned 32-bit,
    little-endian) and their place. The ``ids`` of a ``sequence_id`` in order of
    ``offset`` are the training sequence.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
