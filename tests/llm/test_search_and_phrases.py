"""SimHash groups, ranked search and phrase counts against plain Python on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash

from fxspark.llm import collocations as phrases
from fxspark.llm.collocations import PhraseTrie, association, collocations
from fxspark.llm.fingerprints import similar_fingerprints
from fxspark.llm.ranked_search import rank_documents

DOCUMENT = "doc_id bigint, text string, lang string, print string, terms int"


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def sample_texts(seed: int, count: int) -> list[str | None]:
    """Made-up texts of few words, with near-copies, odd white space and empty ones."""
    rng = random.Random(seed)
    words = ["Sun", "moon", "été", "rain", "x1", "THE", "the", "ﬁn", "и", "blue", "sea wind"]
    texts: list[str | None] = [None, "", " \t\n ", "one", "One two", "one  two"]
    while len(texts) < count:
        base = [rng.choice(words) for _ in range(rng.choice([3, 30, 200]))]
        for _ in range(rng.choice([1, 1, 3])):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "  ", ", ", "\x0b"]).join(copy))
    return texts


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_fingerprints_and_groups_match_all_pairs(spark):
    texts = sample_texts(1, 260)
    rows = [(i * 7 % 260, t, "en", "x", 1) for i, t in enumerate(texts)]
    found = similar_fingerprints(spark.createDataFrame([*rows, (None, "one", "en", "y", 2)], DOCUMENT)).collect()
    prints = {i: fingerprint(t) for i, t, *_ in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            least = min(group[j] for j, b in prints.items() if (a ^ b).bit_count() <= 3)
            if least < group[i]:
                group[i], changed = least, True
    assert len(set(group.values())) < len(group) - 10
    expected = {(i, f"{prints[i]:016x}", group[i]) for i in prints} | {(None, f"{fingerprint('one'):016x}", None)}
    assert {tuple(r) for r in found} == expected and len(found) == 261


def test_a_large_group_of_near_copies_is_one_group(spark, monkeypatch):
    """More fingerprints than a tile holds, all near one text's."""
    monkeypatch.setattr("fxspark.llm.fingerprints.TILE_ROWS", 4)
    base = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join([*base, f"tail{i}"]), "en", "x", 1) for i in range(3000)]
    found = similar_fingerprints(spark.createDataFrame(rows, DOCUMENT))
    assert found.select("fingerprint").distinct().count() > 10
    assert [r[0] for r in found.select("component_id").distinct().collect()] == [0]


def ranked_plainly(docs: list, items: dict, k: int) -> set:
    term = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    counts = [(i, Counter(re.findall(term, lowered(t)))) for i, t in docs]
    number = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in items.items():
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * number // total
            score = 0
            for t in set(re.findall(term, lowered(text))) & set(c):
                weight = math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1)))
                score += weight * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_ranked_search_matches_scoring_every_document(spark, monkeypatch):
    # Small shards, so that the best of several are merged.
    monkeypatch.setattr("fxspark.llm.ranked_search.SHARD_POSTINGS", 200)
    texts = sample_texts(2, 400)
    docs = [(i, t) for i, t in enumerate(texts)] + [(900 + i, t) for i, t in enumerate(texts[:60])]
    items = {"a": "the sun, THE moon", "b": "été и x1 x1 unheard", "c": None, "d": "unheard", None: "blue"}
    documents = spark.createDataFrame([(i, t, "en", "x", 1) for i, t in docs] + [(None, "sun", "en", "x", 1)], DOCUMENT)
    queries = spark.createDataFrame([*items.items()], "item_id string, text string")
    found = rank_documents(documents, queries, k=10).collect()
    assert {tuple(r) for r in found} == ranked_plainly(docs, items, 10) and len(found) == 30


def phrases_plainly(docs: list, least: int, limit: int) -> set:
    total, f = Counter(), defaultdict(Counter)
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            total[lang or "und"] += len(words)
            f[lang or "und"].update(words[i : i + n] for n in range(1, 6) for i in range(len(words) - n + 1))
    out = set()
    for lang, n in total.items():
        common = {p: a for p, a in f[lang].items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in common.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[lang][p[i:j]]}
        rows = []
        for p in common.keys() - inside:
            score, _, left, right = min(
                (1000 * common[p] * n // (f[lang][p[:k]] * f[lang][p[k:]]), k, f[lang][p[:k]], f[lang][p[k:]])
                for k in range(1, len(p))
            )
            rows.append((-score, -common[p], " ".join(p).encode(), left, right))
        for rank, (s, a, p, left, right) in enumerate(sorted(rows)[:limit], 1):
            out.add((lang, rank, p.decode(), -a, left, right, n, -s))
    return out


def test_collocations_match_plain_counts(spark, monkeypatch):
    # Little memory, so that subtrees spill while counting.
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 100)
    texts = sample_texts(3, 300)
    docs = [(t, random.Random(i).choice(["en", "de", None])) for i, t in enumerate(texts)]
    docs += [("New York, new york! new\nyork the big new york city hall", "en")] * 20
    documents = spark.createDataFrame([(i, *d, "x", 1) for i, d in enumerate(docs)], DOCUMENT)
    for limit in (2000, 7):
        found = collocations(documents, least=12, limit=limit).collect()
        assert {tuple(r) for r in found} == phrases_plainly(docs, 12, limit)
    assert len(found) == 21


def test_phrase_trie_bursts_and_spills():
    rng = np.random.default_rng(4)
    # Few first words, many second ones.
    phrases = np.column_stack((rng.integers(0, 3, 6000) << 40, rng.integers(0, 2**62, 900)[rng.integers(0, 900, 6000)]))
    trie, out, runs = PhraseTrie(2, container=50), Counter(), 0
    for at in range(0, len(phrases), 1000):
        trie.add(phrases[at : at + 1000].astype(">u8").view(np.uint8))
        held = len(trie)
        for run, n in trie.spill(held // 2) if at else ():
            runs += 1
            assert run.tolist() == sorted(run.tolist())
            out.update(dict(zip(map(tuple, run.tolist()), n.tolist())))
        assert not at or len(trie) <= held // 2
    for run, n in trie.spill():
        out.update(dict(zip(map(tuple, run.tolist()), n.tolist())))
    assert out == Counter(map(tuple, phrases.tolist())) and len(trie) == 0 and runs > 2


def test_association_is_exact_beyond_64_bits(spark):
    a, n, left, right = 123_456_789_012, 98_765_432_109_876, 234_567_890_123, 345_678_901_234
    row = spark.createDataFrame([(a, n, left, right)], "a bigint, n bigint, l bigint, r bigint")
    assert row.select(association("a", "n", "l", "r")).first()[0] == 1000 * a * n // (left * right)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENT)
    items = spark.createDataFrame([], "item_id string, text string")
    assert similar_fingerprints(none).isEmpty() and collocations(none).isEmpty()
    assert rank_documents(none, items).isEmpty()
    assert rank_documents(none, spark.createDataFrame([("a", "b")], items.schema)).isEmpty()
    one = spark.createDataFrame([(1, None, None, None, None)], DOCUMENT)
    assert similar_fingerprints(one).collect()[0].component_id == 1 and collocations(one).isEmpty()
    assert rank_documents(one, spark.createDataFrame([("a", "b")], items.schema)).isEmpty()
