"""The corpus operators against brute force on small rows made up for these tests, odd ones included."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from emitwise.llm import bpe, ctw, exact_dedup, mixing, near_dups, quality, sharding, token_files, url_filter, warc
from emitwise.llm.storage import new_folder, write_and_read
from emitwise.llm.words import BASE as FACTOR
from emitwise.llm.words import SpanHash, mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, ids string, kept int"

# invented texts: empty, null, very long, repeated, with accents, symbols and special tokens
BASE = " ".join(f"word{i % 97}x{i}" for i in range(120))
TEXTS = [
    "", None, " \n\t", "one", "One.", BASE, BASE, BASE.replace("x7 ", "y "), BASE + " tail", "a b c d", "A b  c D",
    "é x́ İß 12,5 <|endoftext|> <|ENDOFTEXT|> it's...", "z" * 9000, " ".join(["again and again"] * 40),
    "line\nline\n\nother line\nline", "# * $ % & | < >", BASE, "\x1c\x85  ", " ".join(f"w{i}" for i in range(30000)),
]


def rows(texts=TEXTS):
    return [(i * 3, t, None if i % 5 == 0 else "src" + "BAé"[i % 3], "clash", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return write_and_read(spark.createDataFrame(rows(), DOCS).repartition(3), "test-docs")


@pytest.fixture(scope="module")
def no_docs(spark):
    return write_and_read(spark.createDataFrame([], DOCS), "test-docs")


def by_id(df, key="doc_id"):
    found = {r[key]: r for r in df.collect()}
    assert len(found) == df.count()
    return found


def test_encoding_equals_the_library_and_decodes(docs, no_docs):
    definition = bpe.tokenizer_definition()
    library = Tokenizer.from_str(definition)
    tokens = bpe.encode_texts(docs, definition)
    decoded = by_id(bpe.decode_ids(tokens, definition))
    digests = by_id(bpe.round_trip_digests(docs, definition))
    for i, row in by_id(tokens).items():
        ids = library.encode(TEXTS[i // 3] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert decoded[i].text == library.decode(ids, skip_special_tokens=False)
        assert digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert bpe.round_trip_digests(no_docs, definition).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_transducer_on_long_words(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        codec = bpe.BpeCodec(file.read())
    rng = np.random.default_rng(3)
    for text in ["ab" * 3000, "".join(rng.choice(list("theinors"), 5000)), "".join(map(chr, rng.integers(33, 900, 3000)))]:
        ids = codec.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids
        assert codec.decode(codec.encode(text)) == codec.tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("kind", [bpe.BpeCodec, bpe.LibraryCodec])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_with_punctuation_and_accents(name, kind):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        codec = kind(file.read())
    parts = [*"aBÉéß÷×σΣK1²ª.,<|>&'_- \n\u0301\u0338", "'s", "tion", "<|endoftext|>"]  # made-up words of odd parts
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(parts, rng.integers(0, 14))) for _ in range(3000)]
    for text, ids in zip(texts, codec.encode_all(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == codec.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_token_files_hold_all_ids_in_order(spark, docs, no_docs):
    definition = bpe.tokenizer_definition()
    library = Tokenizer.from_str(definition)
    folder = new_folder(spark, "test-tokens")
    found = by_id(token_files.token_digests(token_files.write_token_files(docs, folder, definition, 2), folder))
    start = 0
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(found[i * 3]) == (i * 3, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    folder = new_folder(spark, "test-tokens")
    assert token_files.write_token_files(no_docs, folder, definition, 2).count() == 0


@pytest.mark.parametrize("largest", [True, False])
def test_exact_groups(docs, no_docs, largest):
    groups = collections.defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[text or ""].append(i * 3)
    found = by_id(exact_dedup.exact_groups(docs, keep_largest=largest))
    for text, ids in groups.items():
        keep = max(ids) if largest else min(ids)
        for i in ids:
            assert tuple(found[i]) == (i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest())
    assert exact_dedup.exact_groups(no_docs).count() == 0


def test_exact_groups_over_many_ranges(spark):
    same = spark.createDataFrame([(i, "copy" if i % 3 else f"own {i}", None, "", 0) for i in range(900)], DOCS).repartition(9)
    found = exact_dedup.exact_groups(same).where("group_size > 1").collect()
    assert {(r.keep_id, r.group_size) for r in found} == {(1, 600)} and len(found) == 600


def brute_components(texts, width, percent):
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    up = list(range(len(sets)))

    def root(i):
        return i if up[i] == i else root(up[i])

    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            up[y] = x
    return [(len(s), root(i)) for i, s in enumerate(sets)]


def test_near_groups(spark, docs, no_docs, monkeypatch):
    rng = np.random.default_rng(5)
    near = list(TEXTS)
    for _ in range(60):  # copies of one text with a few words changed, so that only some pairs link
        words = BASE.split()
        for k in rng.integers(0, len(words), rng.integers(0, 6)):
            words[k] = f"new{rng.integers(1000)}"
        near.append(" ".join(words))
    many = write_and_read(spark.createDataFrame(rows(near), DOCS), "test-docs")
    for width, percent, block in ((4, 85, near_dups.BLOCK_SHINGLES), (5, 80, 2000)):
        monkeypatch.setattr(near_dups, "BLOCK_SHINGLES", block)
        found = by_id(near_dups.near_groups(many, width, percent))
        assert [(found[i * 3].n_shingles, found[i * 3].component_id // 3) for i in range(len(near))] == brute_components(near, width, percent)
    assert near_dups.near_groups(no_docs).count() == 0


def test_pairs_below_the_threshold_do_not_link():
    rng, overlap = np.random.default_rng(2), near_dups.Overlap(85)
    for common, links in ((458, []), (460, [(0, 0)])):  # of 500 in each set: 84.5 and 85.2 percent
        for _ in range(400):
            values = rng.integers(0, 1 << 63, 1000 - common, dtype=np.uint64)
            asked, known = np.sort(values[:500]), np.sort(values[500 - common :])
            assert list(near_dups.t_occurrences([asked], [known], overlap)) == links


def test_mix_meets_its_targets(spark, no_docs):
    # one source has most rows; sizes differ widely, some texts are empty
    given = [(i, " ".join(["w"] * (i * 7 % 50)), None if i % 11 == 0 else "abcd"[min(3, i % 9)], "", 0) for i in range(900)]
    docs = spark.createDataFrame(given, DOCS)
    found = by_id(mixing.mix_sources(docs, (5, 2, 1)))
    assert found == by_id(mixing.mix_sources(docs.repartition(5), (5, 2, 1)))
    sources = sorted({s for *_, s, _, _ in given if s}) + [None]
    sizes = {s: sum(len((t or "").split()) for _, t, x, _, _ in given if x == s) for s in sources}
    weights = dict(zip(sources, (5, 2, 1, 5, 2), strict=True))
    target, free = {}, set(sources)
    while True:  # clamp and share again
        level = (sum(sizes.values()) - sum(target.values())) / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * level > 3 * sizes[s]}
        if not full:
            break
        target |= {s: 3 * sizes[s] for s in full}
        free -= full
    target |= {s: weights[s] * level for s in free}
    taken = collections.Counter()
    for i, text, source, _, _ in given:
        row = found[i]
        assert row.size == len(text.split()) and row.source_size == sizes[source] and row.taken <= 3 * row.size
        assert row.target == pytest.approx(target[source])
        taken[source] += row.taken
    for source in sources:
        assert taken[source] == pytest.approx(target[source], abs=50)
    assert mixing.mix_sources(no_docs, (5, 2, 1)).count() == 0


def test_shards_are_even_and_keep_links(spark):
    # a third of the rows is one group, the others are pairs
    rows = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, -1, id div 6) AS `group`", "'x' AS slotted")
    found = sharding.shard_rows(write_and_read(rows, "test-rows"), 7).toPandas()
    by_shard = found.groupby("shard")["slot"].agg(["min", "max", "size", "nunique"])
    assert len(found) == 3000 and found.doc_id.is_unique and len(by_shard) == 7
    assert by_shard["size"].max() - by_shard["size"].min() <= 1
    assert (by_shard["min"] == 0).all() and (by_shard["max"] == by_shard["size"] - 1).all() and (by_shard["size"] == by_shard["nunique"]).all()
    apart = found[found.group >= 0].groupby("group")["shard"].nunique()
    assert (apart == 1).mean() > 0.9
    assert sharding.shard_rows(write_and_read(rows.limit(0), "test-rows"), 7).count() == 0
    assert sorted(r.shard for r in sharding.shard_rows(write_and_read(rows.limit(3), "test-rows"), 7).collect())[-1] < 7


def test_groups_that_fit_a_shard_stay_whole(spark):
    # shards of 5 rows with groups of 2 and 3, and shards of 100 with groups of 100, 60 and 40
    for total, shards, sizes in ((200, 40, [3, 2] * 5), (1000, 10, [100, 100, 60, 60, 40, 40])):
        groups = [g for g, size in enumerate(sizes) for _ in range(size)]
        given = [(i, groups[i] if i < len(groups) else 1000 + i) for i in range(total)]
        rows = write_and_read(spark.createDataFrame(given, "doc_id long, `group` long"), "test-rows")
        found = sharding.shard_rows(rows, shards).toPandas()
        assert (found.groupby("shard").size() == total // shards).all() and len(found) == total
        assert (found.groupby("group")["shard"].nunique() == 1).all()


def test_url_rules_and_model(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    given = [
        ("https://A.Example.net/en/x?q", "a.example.net", "/en/x", "example.net/en/", "allow"),
        ("https://example.net/de", "example.net", "/de", "net/", "block"),
        ("https://notexample.net", "notexample.net", "", None, None),
        ("ftp://x.org/fr/#top", "x.org", "/fr/", "org/fr/", "allow"),
        ("no scheme", "", "", None, None),
        (None, "", "", None, None),
    ]
    good = [f"https://{a}{b}.example.com/{i}" for i, (a, b) in enumerate(itertools.product(["river", "stone", "field", "cloud", "maple"], repeat=2))] * 20
    bad = [f"http://{w}-casino.example.com/{i}" for i, w in enumerate(["win", "top", "best", "max"] * 60)]
    urls = [u for u, *_ in given] + good + bad
    found = by_id(url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules), "page_id")
    for i, (_, host, path, rule, verdict) in enumerate(given):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict if verdict else found[i].verdict in ("allow", "block")
    first = len(given) + len(good)
    assert np.mean([found[i].verdict == "allow" for i in range(len(given), first)]) > 0.97
    assert np.mean([found[i].verdict == "block" for i in range(first, len(urls))]) > 0.97
    assert url_filter.filter_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_warc_round_trip_in_small_sections(spark, monkeypatch):
    # payloads that look like records must not be taken for some
    fake = warc.record(99, b"inner payload", hashlib.sha256(b"inner payload").hexdigest(), None).decode()
    pages = [(0, None), (1, ""), (2, fake), (3, "x" * 99), (4, "x" * 99), (5, "y" * 100), (6, "y" * 100), (7, fake * 30), (8, fake * 30), (9, "é\r\n\r\n")]
    pages += [(i, f"{i} " * (i * 37 % 400)) for i in range(10, 60)]
    monkeypatch.setattr(warc, "SECTION_BYTES", 1500)
    df = spark.createDataFrame(pages, "page_id long, html string").coalesce(1)
    folder = new_folder(spark, "test-warc")
    found = by_id(warc.read_warc(warc.write_warc(warc.first_copies(df), folder), folder), "page_id")
    first = {}
    for i, html in pages:
        data = (html or "").encode()
        keep = first.setdefault(data, i) if len(data) >= 100 else i
        row = found[i]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("response", None) if keep == i else ("revisit", keep))
        assert row.payload == (bytearray(data) if keep == i else None)
    assert len(found) == len(pages)
    folder = new_folder(spark, "test-warc")
    assert warc.read_warc(warc.write_warc(warc.first_copies(df.limit(0)), folder), folder).count() == 0


def test_scores_follow_the_training_texts(spark, docs, no_docs):
    held_out = "doc_id % 2 = 0"
    from pyspark.sql import functions as F

    found = by_id(ctw.score_texts(docs, F.expr(held_out)))
    tokens = {i * 3: [*WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)})), None] for i, t in enumerate(TEXTS)}
    counts = collections.Counter(w for i, words in tokens.items() if i % 2 for w in words)
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert tuple(found[i])[:5] == (i, i % 2 == 0, len(words), sum(counts[w] > 0 for w in words), total)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0
    assert ctw.score_texts(no_docs).count() == 0


def test_context_tree_is_a_distribution_and_learns(spark):
    texts = ["the cat sat on the mat and the dog sat on the rug " * 40] * 30
    docs = write_and_read(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"), "test-docs")
    from pyspark.sql import functions as F

    grams = ctw.with_buckets(ctw.count_bytes(docs.withColumn("held_out", F.col("doc_id") % 3 == 0)), 8)
    counted = grams.toPandas()
    unseen = [int.from_bytes(text, "big") for text in (b"vwxyz", b"xxthe")]
    contexts = np.unique(np.append(counted["gram"].to_numpy() >> 8, unseen)).astype(np.uint64)
    after = (contexts[:, None] << np.uint64(8) | np.arange(256, dtype=np.uint64)).ravel()
    n = np.zeros(len(after), np.int64)
    n[np.searchsorted(after, counted["gram"].to_numpy().astype(np.uint64))] = counted["n"]
    bits = ctw.code_lengths(after, n, ctw.short_contexts(grams)).reshape(-1, 256)
    assert np.exp2(-bits).sum(1) == pytest.approx(1, abs=1e-6)
    held_out = [r for r in ctw.score_texts(docs, F.col("doc_id") % 3 == 0).collect() if r.held_out]
    assert max(r.bits_per_byte for r in held_out) < 1


def bits_by_fifth_byte(spark, filler):
    """Bits of held-out texts whose last byte only the whole context of five bytes tells; those in a row are equally likely."""
    from pyspark.sql import functions as F

    rng = np.random.default_rng(3)
    middles = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 4)) for _ in range(160)]
    texts = [chr(0x30 + x) + middle + chr(0x20 + (x + m) % 16) for m, middle in enumerate(middles) for x in range(16)]
    given = [(i, t) for i, t in enumerate(texts * 4)] + [(len(texts) * 4, "~" * filler)]
    docs = write_and_read(spark.createDataFrame(given, "doc_id long, text string"), "test-docs")
    found = ctw.score_texts(docs, F.col("doc_id") < len(texts)).where("held_out").orderBy("doc_id").toPandas()
    return (-found["score"].to_numpy() / np.log10(2)).reshape(160, 16)


def test_no_context_hides_another(spark):
    bits = bits_by_fifth_byte(spark, 0)
    assert np.ptp(bits, axis=1).max() < 0.5


def test_rare_contexts_count_in_a_large_corpus(spark):
    few, many = bits_by_fifth_byte(spark, 1000), bits_by_fifth_byte(spark, 3_000_000)
    assert many == pytest.approx(few, abs=0.5)


def test_quality_counts_and_model(spark, docs, no_docs):
    rng = np.random.default_rng(1)
    good = [" ".join(rng.choice(["river", "stone", "field", "cloud", "maple", "road"], 80)) for _ in range(150)]
    bad = [" ".join(w + "$$$" for w in rng.choice(["river", "stone", "field", "cloud"], 80)) for _ in range(60)]
    texts = TEXTS + good + bad
    frame = spark.createDataFrame(rows(texts), DOCS)
    first_bad = len(TEXTS) + len(good)
    labels = [(i * 3, int(i < first_bad)) for i in range(len(TEXTS), len(texts), 2)] + [(0, None), (None, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    model = quality.fit(frame, labels)
    found = by_id(quality.judge(frame, model))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = found[i * 3]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row)[1:6] == counts
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    unseen = range(len(TEXTS) + 1, len(texts), 2)  # not among the labels
    judged = [(i < first_bad, found[i * 3].probability >= quality.LEAST_PROBABILITY) for i in unseen]
    assert np.mean([a == b for a, b in judged]) > 0.95
    kept = quality.keep_good(frame, model)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}
    assert quality.judge(no_docs, quality.fit(no_docs, labels)).count() == 0


def test_quality_of_a_text_does_not_depend_on_its_neighbours(spark, docs):
    labels = spark.createDataFrame([(i * 3, i % 2) for i in range(len(TEXTS))], "doc_id long, quality int")
    model = quality.fit(docs, labels)

    def probability(texts):
        return np.concatenate([good for _, _, good, _ in quality.measure(pa.array(texts, pa.string()), model)])

    together = probability(TEXTS)
    for i, text in enumerate(TEXTS):
        (alone,) = probability([text])
        assert alone == together[i]
        data = (text or "").encode()
        words = WORD.findall(text or "")
        hashes = [int(h) for w in words for h in SpanHash(np.frombuffer(w.encode(), np.uint8))(np.array([0]), np.array([len(w.encode())]))]
        keep, base = 64 - quality.KIND_BITS, int(FACTOR)
        pairs = [int(mix(np.array([(a * base + b) % 2**64], np.uint64))[0]) for a, b in zip(hashes, [*hashes[1:], 0], strict=False)]
        threes = [(a << 16 | b << 8 | c) * base % 2**64 for a, b, c in zip(data, [*data[1:], 0], [*data[2:], 0, 0], strict=False)]
        score = 0.0
        for kind, codes in enumerate((hashes, pairs, threes)):
            score += sum(float(model.weights[(c >> keep) + (kind << quality.KIND_BITS)]) for c in codes) / max(len(codes), 1)
        assert alone == pytest.approx(model.probability(np.array([score]))[0], abs=1e-9)


def test_near_copies_of_an_id_with_two_texts(spark):
    other = " ".join(f"other{i}" for i in range(100))
    texts = [(1, BASE), (1, other), (2, BASE + " tail"), (3, other + " tail"), (4, "something else")]
    for order in (texts, texts[::-1]):
        found = near_dups.near_groups(spark.createDataFrame(order, "doc_id long, text string").coalesce(1)).collect()
        assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_exact_copies_without_an_id(spark):
    rows = [(None, "a"), (None, "a"), (5, "a"), (None, "b"), (7, None), (None, "")]
    found = exact_dedup.exact_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found)
    assert kept == [(0, 0, 1, True), (0, 5, 3, False), (0, 5, 3, False), (0, 7, 2, False), (5, 5, 3, True), (7, 7, 2, True)]


def test_sharding_keeps_all_columns(spark):
    names = ["unit", "rank", "run", "seat", "linked", "row", "wanted", "members"]
    rows = spark.range(50).selectExpr("id AS doc_id", "id div 5 AS `group`", *(f"id * {i} AS `{n}`" for i, n in enumerate(names)))
    placed = sharding.shard_rows(rows, 4)
    assert placed.columns == ["doc_id", "group", *names, "shard", "slot"]
    assert all(r[n] == r.doc_id * i for r in placed.collect() for i, n in enumerate(names))


def test_warc_with_long_headers_and_broken_chains(spark, monkeypatch):
    monkeypatch.setattr(warc, "SECTION_BYTES", 3000)
    monkeypatch.setattr(warc, "HEAD_BYTES", 64)
    pages = [(None if i == 3 else i, f"page {i} " * 90) for i in range(12)]
    records = [warc.record(i, html.encode(), hashlib.sha256(html.encode()).hexdigest(), None) for i, html in pages]
    long = [r.replace(b"WARC-Date", b"X-Note: " + b"made up " * 700 + b"\r\nWARC-Date", 1) if i % 4 == 1 else r for i, r in enumerate(records)]

    def read(data):
        folder = new_folder(spark, "test-warc")
        os.makedirs(folder)
        with open(f"{folder}/one.warc", "wb") as file:
            file.write(data)
        found = warc.read_warc(spark.createDataFrame([("one.warc", len(data))], "file string, bytes long"), folder).collect()
        return sorted((-1 if r.page_id is None else r.page_id, bytes(r.payload).decode()) for r in found)

    assert read(b"".join(long)) == sorted((-1 if i is None else i, html) for i, html in pages)
    whole = b"".join(long)
    for broken in (whole[:-700], whole.replace(b"Content-Length: ", b"Content-Length: 1", 9)):
        with pytest.raises(Exception, match="ends within a record|do not lead to its end|damaged"):
            read(broken)


@pytest.mark.parametrize("sections", [1, 2, 3, 4, 5, 8])
def test_warc_of_any_number_of_sections(spark, monkeypatch, sections):
    html = "made up page " * 20
    size = len(warc.record(10, html.encode(), hashlib.sha256(html.encode()).hexdigest(), None))
    monkeypatch.setattr(warc, "SECTION_BYTES", size)
    monkeypatch.setattr(warc, "LEAST_REVISIT_BYTES", 10**6)
    pages = spark.createDataFrame([(10 + i, html) for i in range(sections)], "page_id long, html string").coalesce(1)
    folder = new_folder(spark, "test-warc")
    found = warc.read_warc(warc.write_warc(warc.first_copies(pages), folder), folder).collect()
    assert sorted(r.page_id for r in found) == [10 + i for i in range(sections)]
