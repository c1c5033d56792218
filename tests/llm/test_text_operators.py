"""Operators on document texts against plain Python over small made-up texts."""

from __future__ import annotations

import random
import re
import textwrap

import numpy as np
import pytest

from fxspark.llm.decontamination import find_benchmark_passages
from fxspark.llm.licenses import NOTICES, scan_licenses
from fxspark.llm.near_duplicates import near_duplicates
from fxspark.llm.personal_data import find_personal_data, redact
from fxspark.llm import repeated_passages
from fxspark.llm.repeated_passages import drop_repeated_passages

DOCUMENT = "doc_id bigint, text string, label string"


def made_up_texts(seed: int = 1) -> list[str | None]:
    """Random words with exact copies, near-copies and a shared passage, and odd texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(120)]
    passage = [rng.choice(words) for _ in range(20)]
    texts: list[str | None] = [None, "", "  \t\n", "one", "one", "Two words", "two  WORDS", " ".join(base), " ".join(base)]
    for changes in (1, 2, 3, 5, 8, 13):
        copy = list(base)
        for at in rng.sample(range(len(copy)), changes):
            copy[at] = f"new{rng.random()}"
        texts.append(" ".join(copy))
    for _ in range(6):
        own = [rng.choice(words) for _ in range(30)]
        texts.append("\n".join([" ".join(own[:15]), " ".join(passage), " ".join(own[15:])]))
    return texts


@pytest.fixture
def documents(spark):
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(made_up_texts())], DOCUMENT)


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_match_all_pairs(documents):
    sets = {}
    for i, text in enumerate(made_up_texts()):
        words = spaced((text or "").lower())
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(documents, shingle_words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets
    }


def test_near_duplicates_of_rows_without_id_and_of_no_rows(spark):
    rows = spark.createDataFrame([(None, "a b c", "x"), (None, "a b c", "x"), (1, "a b c", "x")], DOCUMENT)
    found = near_duplicates(rows).collect()
    assert [r.kept for r in found] == [True] * 3
    assert near_duplicates(rows.limit(0)).count() == 0


def test_common_phrase_with_many_contexts_is_searched_window_by_window(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SEGMENTS_PER_KEY", 3)
    # Texts made up for the test: one phrase of 20 words, with other words around it in each.
    phrase = [f"common{i}" for i in range(20)]
    rows = [(n, " ".join([f"a{n}x{i}" for i in range(15)] + phrase + [f"b{n}x{i}" for i in range(15)])) for n in range(40)]
    found = drop_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(row["doc_id"], row["n_words"], row["n_removed"]) for row in found} == {(n, 50, 20 if n else 0) for n in range(40)}


def test_windows_to_remove_do_not_multiply_with_copies(spark):
    segments = spark.createDataFrame([(doc, 10 * doc, 6, "a") for doc in range(1, 9)], "doc_id long, start long, windows long, content string")
    contents = spark.createDataFrame([("a", 1, 8)], "content string, doc_id long, last long")
    runs = spark.createDataFrame([("a", first, 1) for first in range(0, 6, 2)], "content string, first long, count long")
    found = repeated_passages._removed_runs(segments, contents, runs).collect()
    expected = {1: [(10, 1), (12, 1), (14, 1)]} | {doc: [(10 * doc, 6)] for doc in range(2, 9)}
    assert len(found) == len(expected)
    assert {row.doc_id: sorted(tuple(run) for run in row.runs) for row in found} == expected


def test_repeated_passages_match_plain_search(documents):
    texts = {i: spaced(text) for i, text in enumerate(made_up_texts())}
    first: dict[tuple, int] = {}
    for i, words in texts.items():
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    expected = {}
    for i, words in texts.items():
        gone = {j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < i for j in range(k, k + 13)}
        expected[i] = (" ".join(w for j, w in enumerate(words) if j not in gone), len(words), len(gone))
    found = drop_repeated_passages(documents).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found} == expected
    assert any(removed for _, _, removed in expected.values())


def test_benchmark_passages(spark):
    item = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda."
    benchmark = spark.createDataFrame(
        [(7, item), (8, "only three words"), (9, None), (10, ""), (None, "without an id")], "item_id bigint, text string"
    )
    rows = [
        (1, f"Before. {item.upper()} After", "x"),
        (2, "alpha beta gamma delta epsilon zeta eta theta iota", "x"),
        (3, "these are ONLY three-words indeed", "x"),
        (4, None, "x"),
        (5, "text without an id", "x"),
    ]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, items string")
    found = {r.doc_id: (r.n_words, r.hit_words, r["items"]) for r in find_benchmark_passages(documents, benchmark).collect()}
    assert found == {
        1: (13, list(range(1, 12)), ["7"]),
        2: (9, [], []),
        3: (6, [2, 3, 4], ["8"]),
        4: (0, [], []),
        5: (4, [1, 2, 3], []),
    }
    assert [r.hit_words for r in find_benchmark_passages(documents, benchmark.limit(0)).collect()] == [[]] * 5


def test_personal_data_is_found_checked_and_replaced(spark):
    # All addresses and numbers are made up for the test.
    rows = [
        (1, "Mail a.b@example.com, or c@d.example.org.", "x"),
        (2, "Hosts 10.0.0.1 and 300.1.1.1; card 4111 1111 1111 1111, not 4111 1111 1111 1112", "x"),
        (3, "é call +1 (555) 010-9999 now", "x"),
        (4, None, "x"),
        (5, "a" * 50_000, "x"),
    ]
    documents = spark.createDataFrame(rows, DOCUMENT)
    found = find_personal_data(documents)
    spans = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in found.collect()}
    assert spans == {
        1: [("email", "a.b@example.com"), ("email", "c@d.example.org")],
        2: [("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111")],
        3: [("phone", "+1 (555) 010-9999")],
        4: [],
        5: [],
    }
    clean = {r.doc_id: r.text for r in redact(found).collect()}
    assert clean[1] == "Mail [EMAIL], or [EMAIL]." and clean[3] == "é call [PHONE] now" and clean[4] is None


def test_terms_that_give_an_entity_away_are_marked_everywhere(spark):
    # A made-up name far from one made-up address in several letters, and once without it.
    away = ["amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "heath"]
    letters = [(i, f"From Zarquon {' '.join(f'{word}{n}' for n in range(60))} write to z@example.com", 1, 2) for i, word in enumerate(away)]
    others = [(i, f"note {i} about item {i} from to write", 1, 2) for i in range(9, 300)]
    # Columns whose names could clash with those of the search.
    rows = spark.createDataFrame([*letters, (8, "Ask zarquon", 1, 2), *others], "doc_id int, text string, _id int, base int")
    found = find_personal_data(rows)
    assert found.columns == ["doc_id", "text", "_id", "base", "spans"]
    spans = {r.doc_id: [s.value for s in r.spans] for r in found.collect()}
    assert spans == {i: ["z@example.com", "Zarquon"] if i < 8 else ["zarquon"] if i == 8 else [] for i in range(300)}


def test_near_copies_are_no_evidence_against_their_words(spark):
    # Made-up copies of one letter that differ in a word each.
    body = " ".join(f"word{i}" for i in range(200))
    copies = [(i, f"{body} copy{i} sent by z@example.com", "x") for i in range(40)]
    others = [(i, f"note {i} sent by", "x") for i in range(40, 400)]
    found = find_personal_data(spark.createDataFrame(copies + others, DOCUMENT))
    assert found.selectExpr("max(size(spans))").first()[0] == 1


def test_license_notices(spark):
    rows = [
        (1, "Some text.\nLicensed under the Apache License, Version 2.0.\nMore text", "x"),
        (2, "RELEASED under the MIT license. And more text follows here", "x"),
        (3, "A license is needed to drive", "x"),
        (4, None, "x"),
        (5, "", "x"),
    ]
    found = scan_licenses(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert {r.doc_id: (r.license, r.licenses) for r in found} == {
        1: ("Apache-2.0", ["Apache-2.0"]),
        2: ("MIT", ["MIT"]),
        3: (None, []),
        4: (None, []),
        5: (None, []),
    }


def test_license_headers_that_wrap_inside_comments(spark):
    by_name = {}
    for name, notice in NOTICES:
        by_name.setdefault(name, []).append(notice)
    mit = textwrap.wrap(max(by_name["MIT"], key=len), 70)
    rows = [(1, "\n".join(["# Copyright 2020 Someone", "#", *[f"# {line}" for line in mit], "#", "# The above notice stays.", "x = 1"]), "x")]
    expected = {1: ["MIT"]}
    for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"):
        header = "This file is part of Example. " + max(by_name[name], key=len).replace("software:", "software;").replace("Foundation,", "Foundation;")
        lines = textwrap.wrap(header + " It comes without any warranty.", 70)
        rows.append((len(rows) + 1, "\n".join(["/*", *[f" * {line}" for line in lines], " */", "int x;"]), "x"))
        expected[len(rows)] = [name]
    rows.append((len(rows) + 1, "      GNU GENERAL PUBLIC LICENSE\n        Version 3, 29 June 2007\n\n Everyone may copy this text.", "x"))
    expected[len(rows)] = ["GPL-3.0"]
    found = scan_licenses(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert {r.doc_id: r.licenses for r in found} == expected


def test_windows_longer_than_the_usual_index_context_are_found_exactly():
    rng = np.random.default_rng(2)
    # Made-up runs of few different words, so that many long stretches agree before they differ.
    blocks = [rng.integers(0, 2, 20) for _ in range(4)]
    segments = [np.concatenate([blocks[i] for i in rng.integers(0, 4, 6)]) for _ in range(30)]
    window, seen, expected = 40, set(), []
    for segment in segments:
        own = [tuple(segment[i : i + window].tolist()) for i in range(len(segment) - window + 1)]
        expected.append([w in seen for w in own])
        seen.update(own)
    found = repeated_passages.repeated_windows(segments, np.arange(len(segments)), window)
    assert [list(map(bool, x)) for x in found] == expected
