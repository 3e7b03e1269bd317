"""Lexical search, the Merkle manifest and language identification on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emitwise.llm import language, merkle, search
from emitwise.llm.storage import write_and_read
from emitwise.llm.words import text_slices

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, lang string, leaf string, rank int, term string"

# invented texts: empty, null, repeated, very long, other scripts
TEXTS = ["", None, "...", "red Fox", "red fox", "the red red fox's den", "É é fox", "狐 fox 42", "den " * 5000, "a-b_c d", *(f"fox{i % 7} den{i % 5} x{i}" for i in range(300))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 2, t, (None, "en", "de", "zz")[min(i % 9, 3)], "clash", 1, "clash") for i, t in enumerate(TEXTS)]
    return write_and_read(spark.createDataFrame(rows, DOCS).repartition(5), "test-docs")


def best_by_hand(texts: dict[int, str | None], items: dict[int, str | None], k: int) -> list[tuple]:
    def terms(text):
        return TERM.findall((text or "").translate(LOWER))

    bags = {d: Counter(terms(t)) for d, t in texts.items() if terms(t)}
    held, total = len(bags), sum(sum(b.values()) for b in bags.values())
    df = Counter(t for b in bags.values() for t in b)
    rows = []
    for item, text in items.items():
        scores = []
        for doc, bag in bags.items():
            m = 50 + 50 * sum(bag.values()) * held // total
            w = {t: math.floor(1000 * math.log((2 * held + 2) / (2 * df[t] + 1))) for t in set(terms(text))}
            scores.append((-sum(w[t] * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in w), doc))
        rows += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(s for s in scores if s[0])[:k])]
    return rows


@pytest.mark.parametrize("cells", [search.CELLS, 40])
def test_search_equals_brute_force(spark, docs, monkeypatch, cells):
    monkeypatch.setattr(search, "CELLS", cells)  # with 40 cells, items and documents are searched in many parts
    items = {0: "the red fox", 1: "", 2: None, 3: "FOX3 den2 x17 x17", 4: "é 狐", 5: "nowhere", **{6 + i: f"x{i} fox{i % 7} den" for i in range(12)}}
    table = spark.createDataFrame(list(items.items()), "item_id int, text string")
    found = search.search(docs, table, k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == best_by_hand({i * 2: t for i, t in enumerate(TEXTS)}, items, 7)


def test_search_without_documents_or_items(spark, docs):
    items = spark.createDataFrame([(1, "fox"), (1, "den")], "item_id long, text string")
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0
    both = [r.doc_id for r in search.search(docs, items, k=1000).collect()]
    assert len(both) == len(set(both)) == sum(bool(re.search(r"(?i)\b(fox|den)\b", t or "")) for t in TEXTS)


def test_search_passes_over_most_pairs():
    rng = np.random.default_rng(1)
    weights = np.zeros((40, 200), np.int64)
    for i, row in enumerate(weights):
        row[rng.choice(20, 5) + 20 * (i % 10)] = 5000
    shares = np.zeros((200, 1000), np.int64)
    for i in range(1000):
        shares[rng.choice(20, 6) + 20 * (i % 10), i] = rng.integers(1, 900000, 6)
    best = search.BestOf(40, 3)
    scored = search.search_block(search.item_tree(np.arange(40), weights), shares, np.arange(1000), best)
    scored = search.search_block(search.item_tree(np.arange(40), weights), shares, np.arange(1000, 2000), best)
    assert scored < 40 * 1000 / 4
    exact = weights @ np.hstack([shares, shares])
    assert all(found[0].tolist() == sorted(row)[::-1][:3] for found, row in zip(best.found, exact.tolist(), strict=True))


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_by_hand(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    proofs, places = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for proof, p in zip(proofs, places, strict=True):
            first = p - p % fanout
            proof.append(("".join(leaves[first:p]), "".join(leaves[p + 1 : first + fanout])))
        places = [p // fanout for p in places]
        leaves = [sha(*leaves[i : i + fanout]) for i in range(0, len(leaves), fanout)]
    return leaves[0], proofs


@pytest.mark.parametrize(("fanout", "block"), [(2, 4), (3, 3), (2, 4096)])
def test_manifest_equals_a_tree_by_hand(docs, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle, "BLOCK_LEAVES", block)
    leaves = docs.select("doc_id", "lang", "rank", merkle.leaf_hash("doc_id", "text").alias("leaf"))
    proved = merkle.manifest(leaves, by="lang", order="doc_id", fanout=fanout)
    found = {r.doc_id: r for r in proved.withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()}
    groups: dict[str | None, list[int]] = {}
    for i, t in enumerate(TEXTS):
        part = "-" if t is None else f"{len(t.encode())}:{t}"
        assert found[i * 2].leaf == sha(f"{len(str(i * 2))}:{i * 2}", part) and found[i * 2].rank == 1
        groups.setdefault((None, "en", "de", "zz")[min(i % 9, 3)], []).append(i * 2)
    names = sorted(groups, key=lambda name: (name is not None, name))
    trees = {name: tree_by_hand([found[d].leaf for d in groups[name]], fanout) for name in names}
    root, tops = tree_by_hand([trees[name][0] for name in names], fanout)
    for name, top in zip(names, tops, strict=True):
        for doc, proof in zip(groups[name], trees[name][1], strict=True):
            row = found[doc]
            assert (row.subroot, row.root, row.folded) == (trees[name][0], root, root)
            assert list(map(tuple, row.proof)) == proof + top


def test_manifest_of_repeated_rows_and_of_none(docs):
    leaves = docs.select(F.lit(1).alias("doc_id"), "lang", F.sha2("lang", 256).alias("leaf"))
    leaves = leaves.fillna({"leaf": "0" * 64})
    proved = merkle.manifest(leaves, "lang", "doc_id")
    assert proved.count() == len(TEXTS) and proved.where(merkle.fold(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert merkle.manifest(leaves.limit(0), "lang", "doc_id").count() == 0


# invented languages of two families; those of one family share most syllables
SYLLABLES = {"nl": "ka ke ki ko sa", "de": "ka ke ki ko zu", "es": "lo la li le ña", "pt": "lo la li le ão"}


def invented(name: str, seed: int, words: int = 60) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(SYLLABLES[name].split(), 3)) for _ in range(words))


def test_language_of_held_out_texts(spark):
    names = sorted(SYLLABLES)
    rows = [(i, invented(names[i % 4], i), names[i % 4], "clash") for i in range(160)]
    rows += [(1000, None, "de", ""), (1001, "text", None, ""), (1002, "", "es", "")]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string, language string"))
    assert [v.names for v in model.languages] == [["de", "nl"], ["es", "pt"]]
    fresh = [(i, invented(names[i % 4], 7000 + i).upper() if i % 3 else invented(names[i % 4], 7000 + i, 5000)) for i in range(80)]
    odd = [(100, None), (101, ""), (102, "12 -- !?"), (103, "ñ"), (104, "语言")]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(fresh + odd, "doc_id long, text string"), model).collect()}
    # in upper case, accented letters are other characters, so only plain ones are asked for
    asked = [i for i in range(80) if i % 3 == 0 or names[i % 4] in ("de", "nl")]
    assert sum(found[i].lang_pred == names[i % 4] for i in asked) >= 0.95 * len(asked)
    assert [(found[i].lang_pred, found[i].score) for i in (100, 101, 102)] == [("und", 0.0)] * 3
    assert found[103].lang_pred in names and found[104].lang_pred in names
    assert all(0 <= r.score <= 1 for r in found.values())


def test_language_of_a_text_does_not_depend_on_its_neighbours():
    texts = ["ka", "", "Lo la", None, "ka ke"]
    together = next(text_slices(pa.array(texts)))
    kinds = language.features(together)
    for i, text in enumerate(texts):
        alone = language.features(next(text_slices(pa.array([text]))))
        for (codes, bounds), (own, _) in zip(kinds, alone, strict=True):
            assert codes[bounds[i] : bounds[i + 1]].tolist() == own.tolist()


def test_language_with_nothing_to_learn(spark):
    none = spark.createDataFrame([(1, None, None)], "doc_id long, text string, lang string")
    texts = spark.createDataFrame([(1, "ka")], "doc_id long, text string")
    assert language.identify(texts, language.fit(none)).first().lang_pred == "und"
    one = language.fit(spark.createDataFrame([(1, "ka", "de")], "doc_id long, text string, lang string"))
    assert tuple(language.identify(texts, one).first()) == (1, "de", 1.0)
