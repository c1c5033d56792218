"""Each text job over a table folder, as a function of (spark, table_folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.collocations import collocations
from fxspark.llm.decontamination import find_benchmark_passages
from fxspark.llm.fingerprints import similar_fingerprints
from fxspark.llm.licenses import scan_licenses
from fxspark.llm.near_duplicates import near_duplicates
from fxspark.llm.packing import pack, tokenised_pieces
from fxspark.llm.personal_data import PATTERNS, find_personal_data
from fxspark.llm.quality import select_documents
from fxspark.llm.ranked_search import rank_documents
from fxspark.llm.repeated_passages import drop_repeated_passages
from fxspark.llm.storage import read_corpus, stored
from fxspark.llm.token_counts import commit_changes, count_tokens, token_totals
from fxspark.llm.vector_search import top_k
from fxspark.session import new_work_dir


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-copies among all documents: three-word shingles, 85 per cent in common."""
    return near_duplicates(read_corpus(spark, root, "documents"), shingle_words=3, percent=85)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document inside ten-word passages of the benchmark, and the items they come from."""
    documents = read_corpus(spark, root, "documents").select("doc_id", "text")
    found = find_benchmark_passages(documents, read_corpus(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in sequences of at most 2048 tokens."""
    pieces = tokenised_pieces(read_corpus(spark, root, "documents"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, by inner product in steps of 1/256."""
    rows = read_corpus(spark, root, "embeddings").where(
        "NOT exists(embedding, x -> isnan(x) OR abs(x) = double('infinity'))"
    )
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_k(rows.select("vec_id", steps.alias("vector")), "vec_id % 50 = 0", k=5)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices that every document holds."""
    return scan_licenses(read_corpus(spark, root, "documents"))


def token_count_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, from the changes of a new rollup.

    All documents are entered when they arrive, without tokens, and revised when
    they are counted. The second batch is sent twice, as after a lost answer.
    """
    rollup = new_work_dir(spark, "token-rollup")
    counted = stored(count_tokens(read_corpus(spark, root, "documents")), "counts")
    arrived = counted.withColumn("tokens", F.lit(0).cast("bigint"))
    commit_changes(rollup, "arrived", added=arrived)
    for _ in range(2):
        commit_changes(rollup, "counted", added=counted, removed=arrived)
    return token_totals(spark, rollup)


def selected_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents kept by the quality model, with their log importance."""
    kept = select_documents(read_corpus(spark, root, "documents"), read_corpus(spark, root, "labels"))
    return kept.select("doc_id", "log_weight")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, and all spans as text."""
    found = find_personal_data(read_corpus(spark, root, "documents").select("doc_id", "text"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in PATTERNS],
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without 13-word passages that an earlier one has."""
    left = drop_repeated_passages(read_corpus(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_with_similar_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Near-copies among all documents, by fingerprints that differ in three bits at most."""
    return similar_fingerprints(read_corpus(spark, root, "documents"))


def documents_for_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))


def phrases_by_language(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language, of those that occur a hundred times or more."""
    return collocations(read_corpus(spark, root, "documents"))
