"""Ranked lexical search: the best documents for each item of a query set.

Scores follow BM25 in whole numbers, so they do not depend on the order of additions. A
document only matters through the terms that it shares with the items, so one pass over the
texts keeps just their counts.

The search walks two trees at once. Nodes over items hold the highest weight that any item
below gives to a term; nodes over documents hold the highest share that a term reaches in
any document below. Together they bound every score between the two. A pair of nodes is left
out if that bound is below the weakest last place of all items below, so whole groups
of documents are passed over without a change to the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from emitwise.llm.storage import write_and_read
from emitwise.llm.words import LOWER, SpanHash, text_slices
from emitwise.sources.tables import read_table

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; the rest separates them.
TERM_BYTES = np.array([LOWER[b] if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
#: Tables of items or documents by terms have at most so many cells; longer query sets are searched in parts.
CELLS = 1 << 21
BLOCK_ITEMS = 512
BLOCK_DOCS = 1024
#: Nodes over items and over documents have so many children; the top level over documents has at most so many nodes.
ITEM_FANOUT = 8
FANOUT = 4
TOP_NODES = 16
#: Nodes over documents are only opened for nodes of so many items; larger ones are opened first.
FEW_ITEMS = 30
#: The best of so many tasks are brought together first.
TASKS_TOGETHER = 256


@dataclass
class ItemNode:
    """Some similar items: their terms, and the highest weight that one of them gives to each."""

    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    children: list[ItemNode] = field(default_factory=list)


def term_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: index of the first, hashes of all terms, and the bounds of each text's run."""
    for part in text_slices(texts):
        part = replace(part, data=TERM_BYTES[part.data])
        start, end = part.word_spans()
        yield part.first, SpanHash(part.data)(start, end), part.per_text(start)


def item_tree(items: np.ndarray, weights: np.ndarray) -> ItemNode:
    """Splits ``items`` (rows of ``weights``) along the direction in which they differ most, down to single ones."""
    rows = weights[items]
    most = rows.max(axis=0)
    terms = np.flatnonzero(most)
    node = ItemNode(items, terms, most[terms])
    if len(items) > 1:
        spread = rows[:, terms] - rows[:, terms].mean(axis=0)
        along = np.linalg.eigh(spread @ spread.T)[1][:, -1]
        order = items[np.argsort(along, kind="stable")]
        node.children = [item_tree(part, weights) for part in np.array_split(order, min(len(order), ITEM_FANOUT))]
    return node


class BestOf:
    """The ``k`` best documents so far of each item: highest score first, then lowest id."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * n_items
        self.least = np.ones(n_items, np.int64)

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = (np.concatenate(pair) for pair in zip(self.found[item], (scores, ids), strict=True))
        first = np.lexsort((ids, -scores))[: self.k]
        self.found[item] = scores[first], ids[first]
        if len(first) == self.k:
            self.least[item] = scores[first[-1]]


def search_block(root: ItemNode, shares: np.ndarray, ids: np.ndarray, best: BestOf) -> int:
    """Adds documents to ``best``; ``shares`` has a row for each term. Returns how many scores it computed."""
    near = [node.weights @ shares[node.terms] for node in root.children or [root]]
    order = np.lexsort((-np.max(near, axis=0), np.argmax(near, axis=0)))  # documents near the same items side by side
    ids, levels = ids[order], [shares[:, order]]
    while levels[0].shape[1] > TOP_NODES:
        levels.insert(0, np.maximum.reduceat(levels[0], np.arange(0, levels[0].shape[1], FANOUT), axis=1))
    scored, pairs = 0, [(root, 0, np.arange(levels[0].shape[1]))]
    while pairs:
        node, level, docs = pairs.pop()
        bounds = node.weights @ levels[level][node.terms][:, docs]
        reach = bounds >= best.least[node.items].min()
        docs, last = docs[reach], level == len(levels) - 1
        if last and not node.children:
            scored += len(bounds)
            best.add(int(node.items[0]), bounds[reach], ids[docs])
        elif len(docs):
            if not last and len(node.items) <= FEW_ITEMS:
                level += 1
                docs = (docs[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                docs = docs[docs < levels[level].shape[1]]
            pairs += [(child, level, docs) for child in node.children or [node]]
    return scored


def _item_blocks(items: DataFrame) -> Iterator[tuple[list, list[np.ndarray], np.ndarray]]:
    """The items in blocks within :data:`CELLS` and :data:`BLOCK_ITEMS`: their ids, the hashes of their terms, and the vocabulary."""
    merged = items.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text")).orderBy("item_id")
    names, terms, vocabulary = [], [], np.zeros(0, np.uint64)
    for row in merged.toLocalIterator():
        own = np.unique(np.concatenate([h for _, h, _ in term_hashes(pa.array([row.text]))]))
        grown = np.union1d(vocabulary, own)
        if names and (len(names) == BLOCK_ITEMS or (len(names) + 1) * len(grown) > CELLS):
            yield names, terms, vocabulary
            names, terms, grown = [], [], own
        names.append(row.item_id)
        terms.append(own)
        vocabulary = grown
    if len(vocabulary):
        yield names, terms, vocabulary


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (all terms) and the ``terms`` of ``vocabulary`` with their ``counts``, for texts with a term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in term_hashes(batch.column(1)):
                n = len(bounds) - 1
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                text = np.repeat(np.arange(n), np.diff(bounds))[known]
                cells, counts = np.unique(text * len(vocabulary) + place[known], return_counts=True)
                ends = pa.array(np.searchsorted(cells, np.arange(n + 1) * len(vocabulary)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(c.astype(np.int32))) for c in (cells % len(vocabulary), counts)]
                yield pa.record_batch([batch.column(0).slice(first, n), pa.array(np.diff(bounds)), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0")


def _search(docs: DataFrame, terms: list[np.ndarray], vocabulary: np.ndarray, k: int) -> DataFrame:
    """``item`` (place in ``terms``), ``rank``, ``doc_id`` and ``score`` of the best documents for one block of items."""
    bags = write_and_read(count_terms(docs, vocabulary), "search-terms")
    n_docs, n_terms = bags.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    held = bags.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # at most the vocabulary
    holding = np.zeros(len(vocabulary), np.int64)
    holding[held["term"].to_numpy()] = held["count"].to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    weights = np.zeros((len(terms), len(vocabulary)), np.int64)
    for row, own in zip(weights, terms, strict=True):
        at = np.searchsorted(vocabulary, own)
        row[at] = weight[at]
    tree = item_tree(np.arange(len(terms)), weights)
    at_once = max(1, min(CELLS // len(vocabulary), BLOCK_DOCS))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestOf(len(terms), k)
        for batch in batches:
            for first in range(0, batch.num_rows, at_once):
                ids, length, own, counts = batch.slice(first, at_once).columns
                doc = np.repeat(np.arange(len(ids)), np.diff(np.asarray(own.offsets)))
                counts = counts.flatten().to_numpy().astype(np.int64)
                shares = np.zeros((len(vocabulary), len(ids)), np.int64)
                shares[own.flatten().to_numpy(), doc] = 1_000_000_000 * counts // (1000 * counts + 20 * length.to_numpy()[doc])
                search_block(tree, shares, ids.to_numpy(), best)
        item = np.repeat(np.arange(len(terms)), [len(ids) for _, ids in best.found])
        scores, ids = (np.concatenate(column) for column in zip(*best.found, strict=True))
        yield pa.record_batch([pa.array(item), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    length = F.expr(f"50 + (50 * n * {n_docs}L) div {n_terms}L")
    found = bags.where("doc_id IS NOT NULL").select("doc_id", length.alias("length"), "terms", "counts")
    found = found.mapInArrow(walk, "item long, doc_id long, score long").withColumn("task", F.expr(f"spark_partition_id() div {TASKS_TOGETHER}"))
    order = (F.desc("score"), "doc_id")
    for group in (["item", "task"], ["item"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)
    return found.select("item", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` (long) and ``text``, ``items`` the query set with ``item_id`` and
    ``text``. Terms are lower-cased (A-Z only) and looked up by 64-bit hashes. With N texts
    that hold a term, L terms in all and n in the document, a term that df texts hold and the
    document holds tf times adds ``w * (10^9 tf div (1000 tf + 20 m))``, where
    ``w = floor(1000 ln((2N + 2) / (2 df + 1)))`` and ``m = 50 + 50 n N div L``.

    Only scores above 0 count; equal ones are ranked by ascending id. Rows that repeat an
    item id are one item with the terms of all. Documents without an id count in N, L and df
    but are not returned; rows that repeat an id are ranked one by one.
    """
    parts = []
    for names, terms, vocabulary in _item_blocks(items):
        found = write_and_read(_search(docs, terms, vocabulary, k), "search-found")
        schema = StructType([StructField("item", LongType()), items.schema["item_id"]])
        ids = docs.sparkSession.createDataFrame(list(enumerate(names)), schema)
        parts.append(found.join(ids, "item").select("item_id", "rank", "doc_id", "score"))
    if parts:
        return reduce(DataFrame.unionAll, parts)
    return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)


def search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for each item of the ``benchmark`` table."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
