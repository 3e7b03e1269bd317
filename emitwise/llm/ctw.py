"""Language-model scores: context-tree weighting over bytes, beside word frequencies.

A byte is eight binary decisions. For each decision, every context of zero to five
preceding bytes has counts of its own and a Krichevsky-Trofimov estimate from them.
Context-tree weighting mixes the estimates of all depths, each weighted by how well it
described the training texts. The result is a probability for every text and so a code
length for every byte.

All contexts of the training texts are in the model, so it grows with them and is never in one
place. Contexts with the same nearest bytes are weighted together; only the sums of the shortest
ones (:data:`SPLIT`), which the number of byte values bounds, are gathered. Each block of
documents asks for the code lengths of its own bytes after their contexts, and for the counts of
its own words, and gets dictionaries with just those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emitwise.llm.storage import new_folder, open_folder, write_and_read
from emitwise.llm.words import SpanHash, TextSlice, text_slices
from emitwise.sources.tables import read_table

DEPTH = 5
#: Contexts of at least so many bytes are weighted in buckets, all that end alike in the same.
SPLIT = 3
BLOCK_ROWS = 8192
END_KEY = np.uint64(0)
MERGE_AT = 3_000_000


def add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and their summed counts."""
    found, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(inverse, np.concatenate(counts), len(found)).astype(np.int64)


def padded(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """All texts in a row with :data:`DEPTH` zero bytes before each, and the positions of their bytes.

    The first zero after a text stands for its end and counts as one of its bytes.
    """
    lengths = np.diff(part.bounds)
    begins = part.bounds[:-1] + DEPTH * np.arange(1, part.n + 1)
    row = np.zeros(len(part.data) + DEPTH * (part.n + 1), np.uint8)
    row[np.arange(len(part.data)) + np.repeat(begins - part.bounds[:-1], lengths)] = part.data
    places = np.arange(len(part.data) + part.n) + np.repeat(begins - part.bounds[:-1] - np.arange(part.n), lengths + 1)
    return row, places


def context_keys(row: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The bytes before each place as a number, the nearest in the lowest bits."""
    keys = np.zeros(len(row), np.uint64)
    for back in range(1, DEPTH + 1):
        keys[back:] |= row[:-back].astype(np.uint64) << np.uint64(8 * (back - 1))
    return keys[places]


def gram_keys(part: TextSlice) -> np.ndarray:
    """Each byte of the texts and their ends, in the lowest bits, with its context."""
    row, places = padded(part)
    return (context_keys(row, places) << np.uint64(8)) | row[places]


def count_bytes(docs: DataFrame) -> DataFrame:
    """How often each byte follows each context of :data:`DEPTH` bytes in the training texts: ``gram``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        for batch in batches:
            for part in text_slices(batch.column(0), lower=True):
                found, n = np.unique(gram_keys(part), return_counts=True)
                keys.append(found)
                counts.append(n)
                held += len(found)
                if held > MERGE_AT:
                    keys, counts = ([x] for x in add_up(keys, counts))
                    if len(keys[0]) > MERGE_AT // 2:
                        yield pa.record_batch([pa.array(keys[0].view(np.int64)), pa.array(counts[0])], ["gram", "n"])
                        keys, counts = [], []
                    held = sum(map(len, keys))
        if keys:
            found, n = add_up(keys, counts)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], ["gram", "n"])

    counted = docs.where("NOT held_out").select("text").mapInArrow(count, "gram long, n long")
    return write_and_read(counted.groupBy("gram").agg(F.sum("n").alias("n")), "ctw-counts")


TABLE = 4096
#: Logarithms of the gamma function at k + 1/2 and k + 1.
HALVES = 0.5 * np.log(np.pi) + np.concatenate([[0.0], np.cumsum(np.log(np.arange(TABLE - 1) + 0.5))])
WHOLES = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1.0, TABLE)))])


def log_gamma(n: np.ndarray, step: float, table: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function at ``n + step``, from ``table`` for small whole ``n``, else by Stirling's series."""
    found = table[np.minimum(n, TABLE - 1).astype(np.int32)]
    large = n >= TABLE
    x = n[large].astype(float) + step
    found[large] = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x)
    return found


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that the Krichevsky-Trofimov estimator gives any sequence with these counts."""
    known = log_gamma(zeros, 0.5, HALVES) + log_gamma(ones, 0.5, HALVES) - log_gamma(zeros + ones, 1.0, WHOLES)
    return known - np.log(np.pi)


@dataclass
class Level:
    """Decisions after the contexts of one length; ``place`` has the row here of each one after longer contexts."""

    keys: np.ndarray
    place: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weight: np.ndarray
    log_chance: np.ndarray


def decisions(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight decisions of each byte with its context, as keys, and their outcomes."""
    byte, bit = (grams & np.uint64(255))[:, None], np.arange(8, dtype=np.uint64)
    before = (np.uint64(1) << bit) | (byte >> (np.uint64(8) - bit))
    return ((grams & ~np.uint64(255))[:, None] | before).ravel(), ((byte >> (np.uint64(7) - bit)) & np.uint64(1)).ravel().astype(bool)


def shorten(keys: np.ndarray, depth: int) -> np.ndarray:
    """Decisions after the nearest ``depth`` bytes only."""
    return keys & np.uint64((1 << 8 * (depth + 1)) - 1)


def weigh(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray, depths: range) -> list[Level]:
    """From long contexts to short ones: how well a context alone and its longer ones described the data."""
    levels = []
    for depth in depths:
        keys, place = np.unique(shorten(keys, depth), return_inverse=True)
        zeros, ones, longer = (np.bincount(place, x, len(keys)) for x in (zeros, ones, longer))
        alone = log_kt(zeros, ones)
        if depth == DEPTH:
            weight, longer = np.ones(len(keys)), alone
        else:
            longer = np.logaddexp(alone, longer) - np.log(2)
            weight = np.minimum(1, np.exp(alone - np.log(2) - longer))
        levels.append(Level(keys, place, zeros, ones, weight, longer))
    return levels


def mix_down(levels: list[Level], path: np.ndarray) -> Iterator[np.ndarray]:
    """From short contexts to long ones: the estimates mixed so far, the weight left and the last estimate of each decision.

    ``path`` has these for the shortest contexts. A context that never met a decision adds nothing to it.
    """
    for level in reversed(levels):
        mixed, left, last = path
        seen = level.zeros + level.ones > 0
        estimate = (level.ones + 0.5) / (level.zeros + level.ones + 1)
        used = np.where(seen, left * level.weight, 0)
        path = np.stack([mixed + used * estimate, left - used, np.where(seen, estimate, last)])
        yield path
        path = path[:, level.place]


def no_path(n: int) -> np.ndarray:
    return np.repeat([[0.0], [1.0], [0.5]], n, axis=1)


def short_contexts(grams: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Decisions after contexts of fewer than :data:`SPLIT` bytes, by length: sorted keys and paths (:func:`mix_down`)."""

    def sums(group: pa.Table) -> pa.Table:
        keys, one = decisions(group["gram"].to_numpy().view(np.uint64))
        n = np.repeat(group["n"].to_numpy(), 8)
        level = weigh(keys, n * ~one, n * one, np.zeros(len(n)), range(DEPTH, SPLIT - 1, -1))[-1]
        columns = [shorten(level.keys, SPLIT - 1).view(np.int64), level.zeros, level.ones, level.log_chance]
        return pa.table([pa.array(c) for c in columns], ["key", "zeros", "ones", "longer"])

    parts = grams.groupBy("bucket").applyInArrow(sums, "key long, zeros double, ones double, longer double")
    table = parts.groupBy("key").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "longer"))).toArrow()
    keys, *values = (table[c].to_numpy() for c in ("key", "zeros", "ones", "longer"))
    levels = weigh(keys.view(np.uint64), *values, range(SPLIT - 1, -1, -1))
    return [(level.keys, path) for level, path in zip(reversed(levels), mix_down(levels, no_path(len(levels[-1].keys))), strict=True)]


def code_lengths(grams: np.ndarray, n: np.ndarray, short: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Bits for each byte after its context. ``n`` counts them in training; all with the same last :data:`SPLIT` bytes must be there."""
    keys, one = decisions(grams)
    n = np.repeat(n, 8)
    levels = weigh(keys, n * ~one, n * one, np.zeros(len(n)), range(DEPTH, SPLIT - 1, -1))
    path = no_path(len(levels[-1].keys))
    for depth, (known, paths) in enumerate(short):
        own = shorten(levels[-1].keys, depth)
        at = np.searchsorted(known, own)
        match = np.append(known, ~np.uint64(0))[at] == own
        path[:, match] = paths[:, at[match]]
    *_, path = mix_down(levels, path)
    mixed, left, last = path[:, levels[0].place]
    chance = mixed + left * last
    return -np.log2(np.where(one, chance, 1 - chance)).reshape(-1, 8).sum(1)


def ask_by_block(docs: DataFrame, find: Callable[[TextSlice, np.ndarray], tuple[np.ndarray, np.ndarray]], spread: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """What each block of documents has to look up: ``bucket``, ``block``, ``keys`` and ``counts`` (arrays as bytes).

    ``find`` gives keys with counts for some texts, of which a mask tells those for training. Keys with
    equal ``spread`` go to the same bucket.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, keys, counts = None, [], []

        def flush() -> Iterator[pa.RecordBatch]:
            if keys:
                found, n = add_up(keys, counts)
                bucket = (spread(found) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                own = [(b, found[order[i:j]].tobytes(), n[order[i:j]].tobytes()) for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if j > i]
                columns = [pa.array([x[0] for x in own], pa.int32()), pa.array([block] * len(own), pa.int64())]
                yield pa.record_batch([*columns, *(pa.array([x[i] for x in own], pa.binary()) for i in (1, 2))], ["bucket", "block", "keys", "counts"])

        for batch in batches:
            blocks = batch.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                if i == j:
                    continue
                if blocks[i] != block:
                    yield from flush()
                    block, keys, counts = int(blocks[i]), [], []
                trains = ~batch.column("held_out").slice(i, j - i).to_numpy(zero_copy_only=False)
                for part in text_slices(batch.column("text").slice(i, j - i), lower=True):
                    found, n = find(part, trains[part.first : part.first + part.n])
                    keys.append(found)
                    counts.append(n)
                    if sum(map(len, keys)) > MERGE_AT:
                        keys, counts = ([x] for x in add_up(keys, counts))
                        if len(keys[0]) > MERGE_AT // 2:  # the block asks for the rest apart
                            yield from flush()
                            keys, counts = [], []
        yield from flush()

    return docs.select("block", "held_out", "text").mapInArrow(ask, "bucket int, block long, keys binary, counts binary")


def weigh_contexts_by_block(docs: DataFrame, folder: str) -> None:
    """Writes to ``folder`` a dictionary for each block: its bytes after their contexts with their code lengths."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grams = with_buckets(count_bytes(docs), buckets)
    short = short_contexts(grams)

    def answer(asked: pa.Table, trained: pa.Table) -> pa.Table:
        asks = [np.frombuffer(x.as_py(), np.uint64) for x in asked["keys"]]
        known = trained["gram"].to_numpy().view(np.uint64)
        found = np.unique(np.concatenate([*asks, known]))
        n = np.zeros(len(found), np.int64)
        n[np.searchsorted(found, known)] = trained["n"].to_numpy()
        bits = code_lengths(found, n, short).astype(np.float32)
        answers = pa.array([bits[np.searchsorted(found, x)].tobytes() for x in asks], pa.binary())
        return pa.table([asked["block"], asked["keys"], answers], ["block", "keys", "answers"])

    def find(part: TextSlice, trains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = np.unique(gram_keys(part))
        return found, np.zeros(len(found), np.int64)

    asked = ask_by_block(docs, find, scatter).drop("counts")
    answered = asked.groupBy("bucket").cogroup(grams.groupBy("bucket")).applyInArrow(answer, "block long, keys binary, answers binary")
    answered.repartition("block").write.partitionBy("block").parquet(folder)


FACTOR = 2654435761


def scatter(grams: np.ndarray) -> np.ndarray:
    """A number for the last :data:`SPLIT` bytes of each context."""
    nearest = (grams >> np.uint64(8)) & np.uint64((1 << 8 * SPLIT) - 1)
    return ((nearest * np.uint64(FACTOR)) & np.uint64(0xFFFFFFFF)) >> np.uint64(8)


def with_buckets(grams: DataFrame, buckets: int) -> DataFrame:
    """Adds ``bucket``, by the same number as :func:`scatter`."""
    nearest = F.shiftright("gram", 8).bitwiseAND((1 << 8 * SPLIT) - 1)
    return grams.withColumn("bucket", (F.shiftright((nearest * FACTOR).bitwiseAND(0xFFFFFFFF), 8) % buckets).cast("int"))


def word_keys(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text as hashes, and the bounds of its run."""
    start, end = part.word_spans()
    return SpanHash(part.data)(start, end), part.per_text(start)


def count_words_by_block(docs: DataFrame, folder: str) -> DataFrame:
    """Writes to ``folder`` a dictionary for each block: its words with their counts in all training texts.

    Returns one row with ``tokens`` and ``kinds``, all training tokens and the different ones.
    """

    def find(part: TextSlice, trains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words, bounds = word_keys(part)
        found, inverse = np.unique(words, return_inverse=True)
        return np.append(found, END_KEY), np.append(np.bincount(inverse, np.repeat(trains, np.diff(bounds)), len(found)), trains.sum())

    def answer(group: pa.Table) -> pa.Table:
        asked = [np.frombuffer(x.as_py(), np.uint64) for x in group["keys"]]
        found, n = add_up(asked, [np.frombuffer(x.as_py(), np.int64) for x in group["counts"]])
        answers = [n[np.searchsorted(found, x)].tobytes() for x in asked]
        zeros = [0] * (len(asked) - 1)
        columns = [group["block"], group["keys"], pa.array(answers, pa.binary()), pa.array([int(n.sum()), *zeros], pa.int64())]
        return pa.table([*columns, pa.array([int((n > 0).sum()), *zeros], pa.int64())], ["block", "keys", "answers", "tokens", "kinds"])

    answered = ask_by_block(docs, find, lambda keys: keys).groupBy("bucket").applyInArrow(answer, "block long, keys binary, answers binary, tokens long, kinds long")
    answered.repartition("block").write.partitionBy("block").parquet(folder)
    kept = docs.sparkSession.read.schema("tokens long, kinds long").parquet(folder)
    return kept.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("kinds"), F.lit(0)).alias("kinds"))


@lru_cache(maxsize=4)
def _dictionary(folder: str, block: int, kind: type) -> tuple[np.ndarray, np.ndarray]:
    system, path = open_folder(f"{folder}/block={block}")
    table = pq.ParquetDataset(path, filesystem=system, partitioning=None).read(["keys", "answers"])
    keys = np.frombuffer(b"".join(x.as_py() for x in table["keys"]), np.uint64)
    order = np.argsort(keys)
    return keys[order], np.frombuffer(b"".join(x.as_py() for x in table["answers"]), kind)[order]


def score_texts(docs: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Scores every text by models learned from those that are not held out.

    ``docs`` (``doc_id``, ``text``) must be read from Parquet files: the place in them tells which block a
    row is in. ``held_out`` is a condition on its columns, by default a tenth of the rows by a checksum of the id.
    Letters A-Z count as lower case. A text's tokens are its words and one end.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word frequencies), ``score`` (by the context
    tree, of all bytes and the end) and ``bits_per_byte``. An empty or null text has the score of its end.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0 if held_out is None else held_out
    place = F.xxhash64("_metadata.file_path", F.floor(F.col("_metadata.row_index") / BLOCK_ROWS))
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"), place.alias("block"))
    folder = new_folder(docs.sparkSession, "word-counts")
    tokens, kinds = count_words_by_block(docs, folder).first()
    lengths = new_folder(docs.sparkSession, "code-lengths")
    weigh_contexts_by_block(docs, lengths)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                for part in text_slices(batch.column("text").slice(i, j - i), lower=True):
                    known, counts = _dictionary(folder, int(blocks[i]), np.int64)
                    words, bounds = word_keys(part)
                    of_end, of_words = counts[np.searchsorted(known, END_KEY)], counts[np.searchsorted(known, words)]
                    chance = lambda c: np.log10((c + 0.1) / (tokens + 0.1 * (kinds + 1)))
                    base = _sums(chance(of_words), bounds) + chance(of_end)
                    seen = _sums((of_words > 0).astype(np.int64), bounds) + int(of_end > 0)
                    ends = part.bounds + np.arange(part.n + 1)
                    grams, costs = _dictionary(lengths, int(blocks[i]), np.float32)
                    bits = _sums(costs[np.searchsorted(grams, gram_keys(part))].astype(float), ends)
                    first = i + part.first
                    columns = [batch.column("doc_id").slice(first, part.n), batch.column("held_out").slice(first, part.n)]
                    columns += [pa.array(x) for x in (np.diff(bounds).astype(np.int64) + 1, seen, np.full(part.n, tokens, np.int64))]
                    yield pa.record_batch([*columns, *(pa.array(x) for x in (base, -bits * np.log10(2), bits / np.diff(ends)))], names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
    return docs.mapInArrow(
        score,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double",
    )


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores all documents; every tenth by a checksum of its id is held out of the training."""
    return score_texts(read_table(spark, tables_dir, "documents"))
