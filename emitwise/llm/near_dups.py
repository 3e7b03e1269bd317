"""Near-duplicate texts: a Jaccard join on word shingles by T-occurrence search.

Two texts link if their shingle sets overlap enough, so a text's partners are the ones
that occur at least T times in the inverted lists of its shingles (DivideSkip): short
lists are merged, long lists are only probed for texts that the short ones leave over.

The search runs where it can find something:

1. Equal shingle sets become one node.
2. Of two linked nodes, the shingles that come first in hash order overlap in a known
   number (:class:`Overlap`). Nodes that share fewer with any other drop out here, which
   are nearly all texts without a near copy.
3. The others are put into clusters that no link leaves: by counting common short lists,
   and by long lists as a whole.
4. Each cluster is searched exactly. Large clusters are cut into blocks by set size; only
   blocks of similar sizes can link, and each pair of these is a task of its own.

No step samples, and none has a limit on partners.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emitwise.llm.storage import write_and_read
from emitwise.llm.words import SpanHash, mix, shingles, text_slices
from emitwise.operators.graph import components
from emitwise.sources.tables import read_table

#: Lists with more nodes are long.
LONG_LIST = 32
#: A block of a large cluster holds about so many shingles.
BLOCK_SHINGLES = 1_000_000
#: Slots of the table by which the second scan of the texts skips those without candidates.
FILTER_SLOTS = 1 << 22


@dataclass(frozen=True)
class Overlap:
    """What a similarity of ``percent`` demands of two sets."""

    percent: int
    extra: float = 0.05

    def least(self, size):
        """Common elements of a set and any partner, at least."""
        return -(-self.percent * size // 100)

    def prefix(self, size: int) -> int:
        """How many first elements to compare."""
        return min(size, size - self.least(size) + max(1, int(self.extra * size)))

    def common(self, size: Column) -> Column:
        """Common elements within the prefixes of a set of ``size`` and any partner, at least."""
        return F.greatest(F.lit(1), F.floor(F.ceil(F.lit(self.percent) * size / 100) * self.extra))


def _node(shingles: np.ndarray) -> int:
    """Hash of a whole set, as a signed 64-bit integer."""
    joined = np.bitwise_xor.reduce(shingles * np.uint64(3)) + shingles.sum() + np.uint64(len(shingles))
    return int(mix(np.array([joined])).view(np.int64)[0])


def shingle_prefixes(docs: DataFrame, width: int, overlap: Overlap) -> DataFrame:
    """For each text: ``doc_id``, ``n_shingles``, ``node`` (hash of the whole set) and ``first`` (its first shingles)."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1), lower=True):
                start, end = part.word_spans()
                sets = list(shingles(SpanHash(part.data)(start, end), part.per_text(start), width))
                sizes = [len(s) for s in sets]
                first = [s[: overlap.prefix(len(s))].view(np.int64) for s in sets]
                columns = [batch.column(0).slice(part.first, part.n), pa.array(sizes, pa.int64()), pa.array(map(_node, sets), pa.int64())]
                yield pa.record_batch([*columns, pa.array(first, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "node", "first"])

    return docs.select("doc_id", "text").mapInArrow(shingle, "doc_id long, n_shingles long, node long, first array<long>")


def shingle_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The whole shingle sets (``shingles``, 64-bit integers) of the rows of ``wanted`` (``doc_id``, ``node``)."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_SLOTS)).cast("int").alias("slot")
    taken = np.zeros(FILTER_SLOTS, bool)
    taken[wanted.select(slot).distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    packed = np.packbits(taken).tobytes()  # half a megabyte for any number of rows

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(taken[batch.column("slot").to_numpy()]))
            for part in text_slices(batch.column("text"), lower=True):
                start, end = part.word_spans()
                sets = list(shingles(SpanHash(part.data)(start, end), part.per_text(start), width))
                columns = [pa.array(map(_node, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.record_batch([batch.column("doc_id").slice(part.first, part.n), *columns], ["doc_id", "node", "shingles"])

    found = docs.select("doc_id", "text", slot).mapInArrow(shingle, "doc_id long, node long, shingles binary")
    return found.join(wanted, ["doc_id", "node"]).dropDuplicates(["node"])  # an id may have several texts


def candidate_clusters(nodes: DataFrame, overlap: Overlap) -> DataFrame:
    """Clusters of ``nodes`` (``node``, ``n``, ``first``) that hold both ends of every link: ``node``, ``n``, ``root``."""
    entries = nodes.select(F.explode("first").alias("list"), "node", "n")
    shared = entries.groupBy("list").agg(F.count("*").alias("length")).where("length > 1")
    entries = write_and_read(entries.join(shared, "list"), "near-lists")
    long = F.col("length") > LONG_LIST
    counts = entries.groupBy("node").agg(F.count("*").alias("lists"), F.count(F.when(long, 1)).alias("long_lists"), F.first("n").alias("size"))
    counts = counts.where(F.col("lists") >= overlap.common(F.col("size"))).drop("size", "lists")
    entries = write_and_read(entries.join(counts, "node"), "near-lists")

    a, b = (entries.where(~long).select("list", *(F.col(c).alias(f"{c}_{x}") for c in ("node", "n", "long_lists"))) for x in "ab")
    similar = (F.col("n_a") * 100 >= F.col("n_b") * overlap.percent) & (F.col("n_b") * 100 >= F.col("n_a") * overlap.percent)
    pairs = a.join(b, "list").where((F.col("node_a") < F.col("node_b")) & similar)
    pairs = pairs.groupBy("node_a", "node_b").agg(
        F.count("*").alias("common"), F.first(F.least("long_lists_a", "long_lists_b")).alias("maybe"), F.first(F.greatest("n_a", "n_b")).alias("n")
    )
    merged = pairs.where(F.col("common") + F.col("maybe") >= overlap.common(F.col("n"))).select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    # pairs that meet in long lists only
    probed = entries.where(long & (F.col("long_lists") >= overlap.common(F.col("n")))).select("list", "node")
    centres = probed.groupBy("list").agg(F.min("node").alias("b"))
    together = probed.join(centres, "list").select(F.col("node").alias("a"), "b")
    sizes = entries.select("node", "n").distinct()
    return components(merged.union(together)).join(sizes, "node")


def search_groups(clusters: DataFrame, overlap: Overlap) -> DataFrame:
    """Deals nodes to tasks: ``node``, ``task``, ``side``. Linked nodes meet in a task, on two sides or all on side 0.

    A cluster of up to :data:`BLOCK_SHINGLES` is one task. In larger ones, sizes fall into bands
    such that partners are in the same or the next band, and bands into blocks.
    """
    # at most one large cluster for each BLOCK_SHINGLES of candidates
    large = clusters.groupBy("root").agg(F.sum("n").alias("total")).where(F.col("total") > BLOCK_SHINGLES).select("root", F.lit(True).alias("large"))
    marked = clusters.join(large, "root", "left")
    small = marked.where("large IS NULL").select("node", F.concat_ws(":", "root").alias("task"), F.lit(0).alias("side"))
    band = F.floor(F.log(F.col("n").cast("double")) / -math.log(overlap.percent / 100) + 1e-9)
    cut = marked.where("large").select("root", "node", "n", band.alias("band"))
    blocks = write_and_read(cut.groupBy("root", "band").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks")), "near-bands")
    cut = cut.join(blocks, ["root", "band"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    for step, name in ((1, "above"), (-1, "below")):
        cut = cut.join(blocks.select("root", (F.col("band") - step).alias("band"), F.col("blocks").alias(name)), ["root", "band"], "left")

    def tasks(count: str, lower: Column, upper: Column, side: Column) -> DataFrame:
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1)).alias("other")
        dealt = cut.where(F.col(count).isNotNull()).select("*", other)
        return dealt.select("node", F.concat_ws(":", "root", lower, upper).alias("task"), side.alias("side"))

    here = lambda part: F.concat_ws(".", "band", part)
    low, high = F.least("block", "other"), F.greatest("block", "other")
    within = tasks("blocks", here(low), here(high), F.when(F.col("block") > F.col("other"), 1).otherwise(0))
    upward = tasks("above", here(F.col("block")), F.concat_ws(".", F.col("band") + 1, "other"), F.lit(0))
    downward = tasks("below", F.concat_ws(".", F.col("band") - 1, "other"), here(F.col("block")), F.lit(1))
    return small.union(within).union(upward).union(downward)


def t_occurrences(queries: list[np.ndarray], sets: list[np.ndarray], overlap: Overlap) -> Iterator[tuple[int, int]]:
    """All pairs (query, set) that are similar enough."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    joined = np.concatenate(sets)
    order = np.argsort(joined, kind="stable")
    owner, (lists, begins, lengths) = owner[order], np.unique(joined[order], return_index=True, return_counts=True)
    sizes = np.array([len(s) for s in sets])
    is_long = lengths > max(LONG_LIST, len(sets) // 16)
    row = np.cumsum(is_long) - 1
    held = np.zeros((int(is_long.sum()), len(sets)), bool)  # long lists as bits, to be probed
    for i in np.flatnonzero(is_long):
        held[row[i], owner[begins[i] : begins[i] + lengths[i]]] = True
    for q, query in enumerate(queries):
        needed = int(overlap.least(len(query)))
        at = np.searchsorted(lists, query)
        inside = at < len(lists)
        at = at[inside][lists[at[inside]] == query[inside]]
        if len(at) < needed:
            continue
        long, short = at[is_long[at]], at[~is_long[at]]
        spread = np.repeat(begins[short] - np.concatenate([[0], np.cumsum(lengths[short])[:-1]]) if len(short) else begins[short], lengths[short])
        counts = np.bincount(owner[spread + np.arange(len(spread))], minlength=len(sets))
        left = np.flatnonzero((counts >= needed - len(long)) & (100 * np.minimum(sizes, len(query)) >= overlap.percent * np.maximum(sizes, len(query))))
        if len(left) and len(long):
            counts[left] += held[np.ix_(row[long], left)].sum(0)
        for i in left[100 * counts[left] >= overlap.percent * (sizes[left] + len(query) - counts[left])]:
            yield q, int(i)


def search(group: pa.Table, overlap: Overlap) -> pa.Table:
    """Links within a task, as far as they join sets that are not connected yet."""
    nodes, side = group["node"].to_pylist(), group["side"].to_numpy()
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in group["shingles"]]
    asked, known = (np.flatnonzero(side == 0), np.flatnonzero(side == 1)) if side.any() else (np.arange(len(sets)),) * 2
    up = list(range(len(sets)))

    def root(i: int) -> int:
        while up[i] != i:
            up[i] = i = up[up[i]]
        return i

    links = []
    if len(asked) and len(known):
        for q, i in t_occurrences([sets[k] for k in asked], [sets[k] for k in known], overlap):
            x, y = root(int(asked[q])), root(int(known[i]))
            if x != y:
                up[x] = y
                links.append((nodes[asked[q]], nodes[known[i]]))
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})


def near_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per text: ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable by links).

    Words are compared with A-Z in lower case. Texts link if the Jaccard similarity of their sets of
    ``width``-word shingles is ``percent`` or more. A shorter text is one shingle; a text
    without words, or null, links with nothing. Rows that repeat a ``doc_id`` each get a row.
    """
    overlap = Overlap(percent)
    texts = write_and_read(shingle_prefixes(docs, width, overlap), "near-prefixes")
    filled = texts.where("n_shingles > 0")
    nodes = write_and_read(filled.groupBy("node").agg(F.min("doc_id").alias("doc_id")), "near-nodes")
    one_each = filled.join(nodes, ["node", "doc_id"], "left_semi").select("node", F.col("n_shingles").alias("n"), "first")
    clusters = write_and_read(candidate_clusters(one_each, overlap), "near-clusters")
    tasks = write_and_read(search_groups(clusters, overlap), "near-tasks")
    sets = shingle_sets(docs, nodes.join(clusters, "node", "left_semi"), width).select("node", "shingles")
    links = tasks.join(sets, "node").groupBy("task").applyInArrow(lambda group: search(group, overlap), "a long, b long")
    roots = components(links)
    # a group's name is the smallest row of all nodes in it
    named = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = write_and_read(named.join(names, "root").select("node", "component_id"), "near-names")
    rows = filled.select("doc_id", "n_shingles", "node").join(named, "node").select("doc_id", "n_shingles", "component_id")
    return rows.union(texts.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups all documents that share 85% or more of their four-word shingles."""
    return near_groups(read_table(spark, tables_dir, "documents"), width=4, percent=85)
