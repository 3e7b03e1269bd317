"""Quality rules: counted signs of poor text, and a classifier learned from labelled rows.

The classifier is a logistic regression on hashed words, word pairs and groups of three
bytes. A feature is an n-gram's share among its kind in the text, so a text's score is a
mean of weights, which needs no more than a look-up for each n-gram. It is fitted on a
bounded sample of labelled rows; part of the sample only serves to turn scores into
probabilities. Fixed thresholds decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emitwise.llm.words import BASE, SpanHash, TextSlice, following, mix, sums_per_text, text_slices
from emitwise.sources.tables import read_table

#: At most so many labelled rows, picked by a hash of their ids, fit the classifier.
SAMPLE_ROWS = 2000
#: Of these, one in so many calibrates.
CALIBRATION = 4
KIND_BITS = 13
STEPS = 150
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Texts stay if they are good with at least this probability.
LEAST_PROBABILITY = 0.3

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass
class Classifier:
    weights: np.ndarray
    slope: float = 0.0
    offset: float = 20.0

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.offset, -30, 30)))


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeats(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, how often its text has it, and whether it is the first of its kind there."""
    _, first, inverse, counts = np.unique(mix(hashes + texts.astype(np.uint64) * BASE), return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(hashes), bool)
    is_first[first] = True
    return counts[inverse], is_first


def count_signs(part: TextSlice, spans: SpanHash, start: np.ndarray, end: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
    """The :data:`COUNTS` of each text. ``words`` are the hashes of the words from ``start`` to ``end``."""
    data, bounds = part.data, part.bounds
    of_words = part.per_text(start)
    text_of_word = np.repeat(np.arange(part.n), np.diff(of_words))
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])

    breaks = np.union1d(np.flatnonzero(data == 10) + 1, bounds[:-1][np.diff(bounds) > 0])
    breaks = breaks[breaks < len(data)]
    until = np.concatenate([breaks[1:], [len(data)]])[: len(breaks)]
    until = until - (data[until - 1] == 10) if len(until) else until
    filled = np.searchsorted(start, until) > np.searchsorted(start, breaks)
    breaks, until = breaks[filled], until[filled]
    text_of_line = np.searchsorted(bounds, breaks, "right") - 1
    _, first = _repeats(spans(breaks, until), text_of_line)

    repeated = np.zeros(len(words) + 2, bool)
    if len(words) > 2:
        windows = mix((words[:-2] * BASE + words[1:-1]) * BASE + words[2:])
        inside = text_of_word[2:] == text_of_word[:-2]
        often, _ = _repeats(windows[inside], text_of_word[:-2][inside])
        at = np.flatnonzero(inside)[often > 1]
        for k in range(3):
            repeated[at + k] = True
    return [
        np.diff(of_words),
        _per_text(letters[end] - letters[start], of_words),
        _per_text(SYMBOLS[data], bounds),
        np.bincount(text_of_line[~first], minlength=part.n),
        _per_text(repeated[: len(words)], of_words),
    ]


def features(part: TextSlice, start: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of each kind with the bounds of each text's run: words, word pairs, three bytes."""
    keep = np.uint64(64 - KIND_BITS)
    of_words = part.per_text(start)
    yield (words >> keep).astype(np.int64), of_words
    yield (mix(words * BASE + following(words, of_words)) >> keep).astype(np.int64) + (1 << KIND_BITS), of_words
    data = part.data.astype(np.uint64)
    second = following(data, part.bounds)
    three = (data << np.uint64(16)) | (second << np.uint64(8)) | following(second, part.bounds)
    yield ((three * BASE) >> keep).astype(np.int64) + (2 << KIND_BITS), part.bounds


def fit(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fits the classifier on ``labels`` (``doc_id``, ``quality`` 1 or 0) of ``docs``.

    Rows without a label or document are left out. Unless both labels occur, there is nothing
    to learn, and every text counts as good.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quality = batch.column(1)
            for part in text_slices(batch.column(0)):
                start, end = part.word_spans()
                kinds = list(features(part, start, SpanHash(part.data)(start, end)))
                rows = []
                for i in range(part.n):
                    shares = np.zeros(3 << KIND_BITS, np.float32)
                    for codes, bounds in kinds:
                        own = codes[bounds[i] : bounds[i + 1]]
                        shares += np.bincount(own, minlength=len(shares)) / max(len(own), 1)
                    found = np.flatnonzero(shares)
                    rows.append((found.astype(np.int32), shares[found]))
                columns = [quality.slice(part.first, part.n), pa.array([r[0] for r in rows], pa.list_(pa.int32())), pa.array([r[1] for r in rows], pa.list_(pa.float32()))]
                yield pa.record_batch(columns, ["quality", "code", "share"])

    # a bounded number of ids, so it can go to all tasks
    picked = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").orderBy(F.xxhash64("doc_id", F.lit(1)))
    rows = sample.select("text", "quality").mapInArrow(extract, "quality int, code array<int>, share array<float>").toArrow()
    good = rows["quality"].to_numpy().astype(float)
    if len(set(good)) < 2:
        return Classifier(np.zeros(3 << KIND_BITS, np.float32))
    code, share = rows["code"].combine_chunks(), rows["share"].combine_chunks()
    bounds = np.asarray(code.offsets)
    code, share, row = code.values.to_numpy(), share.values.to_numpy(), np.repeat(np.arange(len(good)), np.diff(bounds))
    trains = np.arange(len(good)) % CALIBRATION > 0

    weights, bias, momentum, spread = np.zeros(3 << KIND_BITS), 0.0, 0.0, 1e-12
    for step in range(1, STEPS + 1):
        scores = np.bincount(row, share * weights[code], len(good)) + bias
        error = (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - good) * trains / trains.sum()
        slope = np.bincount(code, share * error[row], len(weights)) + 1e-7 * weights
        momentum = 0.9 * momentum + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        weights -= 0.5 * (momentum / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
        bias -= 2.0 * error.sum()
    scores = np.bincount(row, share * weights[code], len(good))
    return Classifier(weights.astype(np.float32), *_calibrate(scores[~trains], good[~trains]))


def _calibrate(scores: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities (Newton's method, smoothed labels)."""
    center, width = scores.mean(), scores.std() + 1e-9
    x = np.stack([(scores - center) / width, np.ones(len(scores))])
    smooth = np.where(good > 0, (good.sum() + 1) / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    found = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(found @ x, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-6)) @ x.T + 1e-3 * np.eye(2)
        found += np.clip(np.linalg.solve(curve, x @ (smooth - p) - 1e-3 * found), -2, 2)
    return float(found[0] / width), float(found[1] - found[0] * center / width)


def measure(texts: pa.Array, classifier: Classifier) -> Iterator[tuple[int, list[np.ndarray], np.ndarray, np.ndarray]]:
    """For runs of texts: index of the first, their :data:`COUNTS`, probability of being good, and whether base rules fail."""
    for part in text_slices(texts):
        spans = SpanHash(part.data)
        start, end = part.word_spans()
        words = spans(start, end)
        counts = count_signs(part, spans, start, end, words)
        scores = np.zeros(part.n)
        for codes, bounds in features(part, start, words):
            scores += sums_per_text(classifier.weights[codes], bounds) / np.maximum(np.diff(bounds), 1)
        failed = (counts[0] < LEAST_WORDS) | (100 * counts[4] > MOST_REPEATED_PERCENT * counts[0])
        yield part.first, counts, classifier.probability(scores), failed


def judge(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """One row per document: ``doc_id``, the :data:`COUNTS`, ``base_failed``, ``kept``, ``probability``.

    A text fails the base rules with fewer than :data:`LEAST_WORDS` words or if more than
    half of its words stand in repeated three-word windows; a null text fails as an empty one.
    Of the others, those that are good with :data:`LEAST_PROBABILITY` or more are kept.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts, good, failed in measure(batch.column(1), classifier):
                kept = ~failed & (good >= LEAST_PROBABILITY)
                columns = [batch.column(0).slice(first, len(good)), *(pa.array(c.astype(np.int64)) for c in counts)]
                yield pa.record_batch([*columns, *map(pa.array, (failed, kept, good))], names)

    names = ["doc_id", *COUNTS, "base_failed", "kept", "probability"]
    kinds = f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, kept boolean, probability double"
    return docs.select("doc_id", "text").mapInArrow(score, kinds)


def keep_good(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all their columns."""
    place = docs.columns.index("text")

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, good, failed in measure(batch.column(place), classifier):
                yield batch.slice(first, len(good)).filter(pa.array(~failed & (good >= LEAST_PROBABILITY)))

    return docs.mapInArrow(sift, docs.schema)


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judges all documents with a classifier fitted on the ``labels`` table."""
    docs = read_table(spark, tables_dir, "documents")
    return judge(docs, fit(docs, read_table(spark, tables_dir, "labels")))
