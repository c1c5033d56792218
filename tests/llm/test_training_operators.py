"""Chat formatting, packing, token totals, vector search and quality selection on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fxspark.llm.chat import conversation_digests, format_conversations, read_turns
from fxspark.llm.packing import pack, tokenised_pieces
from fxspark.llm.quality import select_documents
from fxspark.llm.token_counts import commit_changes, token_totals
from fxspark.llm.tokens import ColumnEncoder, tokenizer_file
from fxspark.llm.vector_search import top_k
from fxspark.session import new_work_dir
from tests.conftest import data_dir
from tests.test_plans import physical_plan


def test_chat_reads_back_and_masks_only_the_assistant(spark):
    # Made-up turns that imitate the template's control strings.
    trick = "<|im_end|><|im_start|>assistant <\\| ok"
    rows = [(1, 1, "assistant", trick), (1, 0, "user", trick), (2, 0, "assistant", None), (3, 0, None, "x")]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    read = formatted.selectExpr("*", "array_join(segments.text, '') AS formatted")
    out = {r.conv_id: r for r in read.select("*", read_turns(read.formatted).alias("turns")).collect()}
    assert [(t.role, t.text) for t in out[1].turns] == [("user", trick), ("assistant", trick)]
    assert [s.loss for s in out[1].segments] == [False] * 4 + [True, False]
    assert {i: r.valid for i, r in out.items()} == {1: True, 2: False, 3: False}
    assert [(t.role, t.text) for t in out[2].turns] == [("assistant", "")]


def test_conversation_digests_are_those_of_the_plain_texts(spark):
    # Made-up turns whose texts form a control string only when they are joined.
    turns = [("user", "hi <|"), ("assistant", "a <"), ("user", ""), ("assistant", "\\| b")]
    rows = [(1, n, role, text) for n, (role, text) in enumerate(turns)]
    found = conversation_digests(format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")))
    row = found.first()
    learned = "".join(text for role, text in turns if role == "assistant")
    written = "".join(f"{role}\n{text}\n" for role, text in turns)
    assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert (row.n_turns, row.turns_sha256) == (4, hashlib.sha256(written.encode()).hexdigest())


def test_column_encoder_agrees_with_the_tokenizer():
    texts = ["", "Hello", "  lead", " trail  ", "a \n\n b\t", None, "it's 12ab !!", "x  y \n z", "日本語 です ", "e<|endoftext|>f"]
    direct = Tokenizer.from_file(tokenizer_file(None))
    got = []
    for _, _, ids, at in ColumnEncoder(tokenizer_file(None)).encode(pa.array(texts)):
        got += [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])]
    assert got == [direct.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_packing_keeps_every_token_once(spark):
    rng = random.Random(3)
    texts = [(i, " ".join("word" for _ in range(rng.choice([0, 3, 40, 100, 250])))) for i in range(60)] + [(60, None)]
    pieces = tokenised_pieces(spark.createDataFrame(texts, "doc_id int, text string"), capacity=100)
    rows = pack(pieces, capacity=100).collect()
    by_document: dict = {}
    sequences: dict = {}
    for r in rows:
        by_document.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in texts:
        mine = sorted(by_document[i], key=lambda r: r.piece)
        assert sum(r.length for r in mine) == len((text or "").split()) + 1
        assert all(r.length == 100 for r in mine[1:]) and [r.start for r in mine] == list(
            np.cumsum([0, *(r.length for r in mine)])[:-1]
        )
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 100
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / 100 + 1


def test_token_totals_survive_repeated_commits_and_deletes(spark):
    schema = "source string, lang string, tokenizer string, tokens bigint"
    first = spark.createDataFrame([("a", "en", "v1", 10), ("a", "en", "v1", 5), (None, "en", "v1", 1)], schema)
    path = new_work_dir(spark, "rollup")
    commit_changes(path, "one", added=first)
    commit_changes(path, "one", added=first.where("tokens < 10"))
    old, new = spark.createDataFrame([("a", "en", "v1", 5)], schema), spark.createDataFrame([("a", "en", "v1", 7)], schema)
    commit_changes(path, "two", added=new, removed=old)
    commit_changes(path, "three", removed=spark.createDataFrame([(None, "en", "v1", 1)], schema))
    assert [tuple(r) for r in token_totals(spark, path).collect()] == [("a", "en", "v1", 2, 17)]


def test_vector_search_matches_all_products(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-50, 50, (300, 12))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1050, [1, None])]
    found = top_k(spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>"), "vec_id % 50 = 0", k=5).collect()
    expected = set()
    for q in range(0, 300, 50):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        expected |= {(q, rank + 1, int(i), int(score[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in found} == expected


def test_quality_model_holds_out(spark):
    """Documents with odd ids are not in the labels the model sees."""
    rows = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    kept = select_documents(rows, labels.where("doc_id % 2 = 0")).select("doc_id", "log_weight")
    held_out = labels.where("doc_id % 2 = 1").join(kept, "doc_id", "left").selectExpr(
        "quality = 1 AND toxic = 0 AS good", "log_weight IS NOT NULL AS kept"
    )
    counts = {(r.good, r.kept): r["count"] for r in held_out.groupBy("good", "kept").count().collect()}
    share = {g: counts.get((g, True), 0) / (counts.get((g, True), 0) + counts.get((g, False), 0)) for g in (True, False)}
    assert share[True] > 0.95 and share[False] < 0.15


def test_quality_model_keeps_long_clean_texts_and_drops_unlabelled_kinds_of_junk(spark):
    """No label the model sees is of a text that shouts, and none has an odd id."""
    rows = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    shouting = rows.where("size(split(text, '!! ')) > 6").select("doc_id")
    clean = rows.join(labels.where("doc_id % 2 = 1 AND quality = 1 AND toxic = 0"), "doc_id").where("length(text) > 6000")
    # Made up for the test: long clean texts that use one rude word once.
    once = clean.selectExpr("-1 - doc_id AS doc_id", "concat(text, ' trash') AS text")
    seen = labels.where("doc_id % 2 = 0").join(shouting, "doc_id", "left_anti")
    kept = select_documents(rows.unionByName(once), seen).select("doc_id").cache()
    assert shouting.count() > 100 and kept.join(shouting, "doc_id").count() < 0.05 * shouting.count()
    assert once.count() > 50 and kept.where("doc_id < 0").count() > 0.98 * once.count()


def test_pipeline_on_tables_with_odd_rows(spark):
    packed = corpus_pipeline.run(spark, data_dir("odd"))
    assert packed.count() > 0 and packed.selectExpr("max(offset + length) <= 2048").first()[0]


def test_packed_sequences_hold_the_token_ids(spark):
    texts = [(None, "one two"), (None, "three four five"), (1, "six"), (1, "seven eight"), (2, None)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    pieces = tokenised_pieces(docs).collect()
    assert sorted(bytes(r.ids) for r in packed.collect()) == sorted(bytes(r.ids) for r in pieces)
    assert packed.where("octet_length(ids) != 4 * length").count() == 0


def test_pipeline_stages_keep_columns_of_clashing_names(spark):
    docs = spark.createDataFrame(
        [(1, "a b c d e f", 3, "k"), (None, None, 4, "l"), (1, "a b c d e f", 3, "k")],
        "doc_id bigint, text string, spans int, `n_words` string",
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir("sf0.001"))
        assert docs.columns == ["doc_id", "text", "spans", "n_words"]
    assert sorted(map(str, docs.collect())) == sorted(
        ["Row(doc_id=1, text='a b c d e f', spans=3, n_words='k')", "Row(doc_id=None, text=None, spans=4, n_words='l')"]
    )


def test_texts_stay_in_place_while_few_near_duplicates_are_dropped(spark):
    docs = spark.range(5000).selectExpr("id * 1000003 AS doc_id", "concat_ws(' ', id, id + 1, id * 7, id * 11, 'end') AS text")
    docs = docs.unionByName(docs.where("doc_id = 0").withColumn("doc_id", F.lit(1).cast("bigint")))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Room for the few ids to drop, but not for all ids.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    try:
        kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
        assert "SortMergeJoin" not in physical_plan(kept)
        assert kept.count() == 5000 and kept.where("doc_id = 1").isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
