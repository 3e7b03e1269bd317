"""Language identification in two steps: first the family, then the language within it.

At both steps, a linear support vector machine for each pair of candidates votes. Languages
of different families differ in almost every word, so few machines see them; closely
related ones get machines that only had to learn their differences.

A text is described by the shares of its words and of its groups of three bytes. Letters
count, digits and signs do not. The machines learn from a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emitwise.llm.storage import write_and_read
from emitwise.llm.words import BASE, LOWER, SpanHash, TextSlice, following, sums_per_text, text_slices
from emitwise.sources.tables import read_table

#: Families of languages by ISO 639-1 code. A language that is not listed is a family of its own.
FAMILIES = {
    "Germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "Romance": "ca es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd gv",
    "Uralic": "et fi hu",
    "Turkic": "az kk ky tk tr tt ug uz",
    "Indo-Aryan": "as bn gu hi mr ne or pa si ur",
    "Iranian": "fa ku ps tg",
    "Dravidian": "kn ml ta te",
    "Semitic": "am ar he mt ti",
    "Austronesian": "id jv mg mi ms su tl",
}
UNKNOWN = "und"

#: The machines learn from at most so many rows of each of the most frequent languages, picked by a hash of their ids.
SAMPLE_ROWS = 500
MOST_LANGUAGES = 100
KIND_BITS = 14

LETTERS = np.array([LOWER[b] if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def features(part: TextSlice) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed words and groups of three bytes, each with the bounds of each text's run."""
    keep = np.uint64(64 - KIND_BITS)
    part = replace(part, data=LETTERS[part.data])
    start, end = part.word_spans()
    words = (SpanHash(part.data)(start, end) >> keep).astype(np.int64)
    data = part.data.astype(np.uint64)
    second = following(data, part.bounds, 32)  # texts end with spaces, whatever follows
    groups = (data << np.uint64(16)) | (second << np.uint64(8)) | following(second, part.bounds, 32)
    groups = ((groups * BASE) >> keep).astype(np.int64) + (1 << KIND_BITS)
    return [(words, part.per_text(start)), (groups, part.bounds)]


@dataclass
class Vote:
    """Candidates and a linear machine for each pair of them; positive margins speak for the first."""

    names: list[str]
    weights: np.ndarray
    biases: np.ndarray

    def choose(self, kinds: list[tuple[np.ndarray, np.ndarray]], texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each of ``texts``, the candidate with most votes and how sure its machines are (0 to 1)."""
        sure = np.zeros((len(texts), len(self.names)))
        votes = np.zeros_like(sure)
        runs = []
        for codes, bounds in kinds:
            among = np.zeros(len(bounds) - 1, bool)
            among[texts] = True
            sizes = np.diff(bounds)
            runs.append((codes[np.repeat(among, sizes)], np.concatenate([[0], np.cumsum(sizes[texts])])))
        for (a, b), weights, bias in zip(combinations(range(len(self.names)), 2), self.weights, self.biases, strict=True):
            margin = np.full(len(texts), bias)
            for codes, bounds in runs:
                margin += sums_per_text(weights[codes], bounds) / np.maximum(np.diff(bounds), 1)
            for first, sign in ((a, 1), (b, -1)):
                sure[:, first] += 1 / (1 + np.exp(-2 * np.clip(sign * margin, -15, 15)))
                votes[:, first] += (margin > 0) == (sign > 0)
        best = np.argmax(votes + sure / max(1, len(self.names)), axis=1)
        return best, sure[np.arange(len(texts)), best] / (len(self.names) - 1) if len(self.names) > 1 else np.ones(len(texts))


@dataclass
class LanguageModel:
    families: Vote
    languages: list[Vote]

    def predict(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Language and certainty of each text; :data:`UNKNOWN` and 0 without a letter."""
        found, scores = np.full(part.n, UNKNOWN, object), np.zeros(part.n)
        lettered = np.zeros(part.n, bool)
        for i, (a, b) in enumerate(zip(part.bounds[:-1], part.bounds[1:], strict=True)):
            lettered[i] = any(map(str.isalpha, part.data[a:b].tobytes().decode()))
        texts = np.flatnonzero(lettered)
        if len(texts) and self.families.names:
            kinds = features(part)
            family, first = self.families.choose(kinds, texts)
            for i in np.unique(family):
                own = family == i
                language, second = self.languages[i].choose(kinds, texts[own])
                found[texts[own]] = np.array(self.languages[i].names, object)[language]
                scores[texts[own]] = first[own] * second
        return found, scores


def _train(rows: DataFrame, label: str, names: list[str]) -> Vote:
    machine = LinearSVC(maxIter=12, regParam=0.01, tol=1e-3)
    fitted = []
    for a, b in combinations(names, 2):
        pair = rows.where(F.col(label).isin(a, b)).select("features", (F.col(label) == a).cast("double").alias("label"))
        fitted.append(machine.fit(pair))
    weights = np.array([m.coefficients.toArray() for m in fitted], np.float32)
    return Vote(names, weights, np.array([m.intercept for m in fitted]))


def fit(docs: DataFrame, families: Mapping[str, str] = FAMILIES) -> LanguageModel:
    """Learns from the ``text`` and ``lang`` of ``docs``; rows without either are left out.

    ``families`` names the languages of each family. Rows that repeat a ``doc_id`` are picked together.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                kinds, rows = features(part), []
                for i in range(part.n):
                    shares = np.zeros(2 << KIND_BITS)
                    for codes, bounds in kinds:
                        own = codes[bounds[i] : bounds[i + 1]]
                        shares += np.bincount(own, minlength=len(shares)) / max(len(own), 1)
                    found = np.flatnonzero(shares)
                    rows.append((found, shares[found]))
                lists = [pa.array([r[k] for r in rows], pa.list_(kind)) for k, kind in enumerate((pa.int32(), pa.float64()))]
                yield pa.record_batch([batch.column(1).slice(part.first, part.n), *lists], ["lang", "code", "share"])

    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", F.xxhash64("doc_id").alias("place"))
    frequent = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES)
    # of a frequent language, about twice the rows wanted take part in the choice
    low = F.pmod("place", F.lit(1 << 40)).cast("double") * F.col("count") < F.lit(2.0 * SAMPLE_ROWS * (1 << 40))
    shuffled = Window.partitionBy("lang").orderBy("place", "doc_id")
    picked = known.join(F.broadcast(frequent), "lang").where(low).withColumn("rank", F.row_number().over(shuffled))
    picked = picked.where(F.col("rank") <= SAMPLE_ROWS).select("doc_id", "lang").distinct()
    # a bounded number of ids, so it can go to all tasks
    sample = docs.select("doc_id", "text", "lang").join(F.broadcast(picked), ["doc_id", "lang"]).select("text", "lang")
    counted = write_and_read(sample.mapInArrow(extract, "lang string, code array<int>, share array<double>").coalesce(4), "language-sample")

    names = sorted(r.lang for r in counted.select("lang").distinct().collect())
    family_of = {language: family for family, members in families.items() for language in members.split()}
    groups: dict[str, list[str]] = {}
    for name in names:
        groups.setdefault(family_of.get(name, name), []).append(name)
    vector = F.udf(lambda code, share: SparseVector(2 << KIND_BITS, code, share), VectorUDT())
    family = F.element_at(F.create_map(*(F.lit(x) for n in names for x in (n, family_of.get(n, n)))), F.col("lang")) if names else F.lit("")
    rows = counted.select("lang", family.alias("family"), vector("code", "share").alias("features")).persist()
    model = LanguageModel(_train(rows, "family", list(groups)), [_train(rows, "lang", members) for members in groups.values()])
    rows.unpersist()
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for each text; ``und`` and 0 for null and for texts without a letter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                found, scores = model.predict(part)
                yield pa.record_batch([batch.column(0).slice(part.first, part.n), pa.array(found, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """About a quarter of all ids, by their CRC-32."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def identify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifies the language of all documents with a model that has not seen the held-out ones."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify(docs, fit(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
