"""A Merkle manifest of a dataset: one hash for all rows, and a short proof for each row.

Rows are the leaves of one hash tree for each group (such as a language), and the roots of
the groups are the leaves of a last tree with the root of the dataset. A row's proof holds
the hashes beside its path to the root, so the row can be checked against the root alone.

Every tree is cut into aligned blocks of leaves. A task hashes a block, and from then on
the blocks exchange hashes in a butterfly: in each round, a block gets the roots of the
neighbouring subtrees, each from another block, and hashes their parent itself. Ancestors
are hashed by every block below them, but a block ends up with the upper part of its
proofs without a way back down the tree, and no task holds more than a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emitwise.llm.storage import write_and_read
from emitwise.sources.tables import read_table

#: A task hashes at most so many leaves at once.
BLOCK_LEAVES = 4096
PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts put together."""
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(*columns: Column | str) -> Column:
    """Hash of a row: each value with its length in bytes before it, ``-`` for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, beside: digest(beside["before"], node, beside["after"]))


def hash_block(leaves: list[str], fanout: int, height: int | None) -> tuple[str, list[tuple[list[str], list[str]]]]:
    """The root over ``leaves``, and for each level what stands before and after each leaf's path.

    The tree has ``height`` levels, or as many as it takes to get a single root.
    """
    nodes, levels, width = leaves, [], 1
    while len(nodes) > 1 if height is None else len(levels) < height:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        before = ["".join(run[:k]) for run in runs for k in range(len(run))]
        after = ["".join(run[k + 1 :]) for run in runs for k in range(len(run))]
        levels.append(([before[i // width] for i in range(len(leaves))], [after[i // width] for i in range(len(leaves))]))
        nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
        width *= fanout
    return nodes[0], levels


def _block_hasher(fanout: int, height: int) -> Callable[[pa.Table], pa.Table]:
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("seq")
        leaves = pc.struct_field(block["row"].combine_chunks(), "leaf").to_pylist()
        whole = block["size"][0].as_py() <= fanout**height
        root, levels = hash_block(leaves, fanout, None if whole else height)
        order = np.arange(len(levels) * len(leaves)).reshape(len(levels), len(leaves)).T.ravel()
        before, after = (pa.array([h for level in levels for h in level[side]], pa.string()).take(pa.array(order)) for side in (0, 1))
        beside = pa.StructArray.from_arrays([before, after], ["before", "after"])
        proof = pa.ListArray.from_arrays(pa.array(np.arange(len(leaves) + 1, dtype=np.int32) * len(levels)), beside)
        return block.drop_columns("seq").append_column("node", pa.array([root] * len(leaves))).append_column("proof", proof)

    return run


def _exchange(blocks: DataFrame, fanout: int, span: int) -> DataFrame:
    """One round: blocks below one parent swap the roots of their subtrees of ``span`` blocks and hash the parent."""
    own = F.expr(f"block div {span}")
    runs = F.ceil(F.col("blocks") / span)
    first = own - own % fanout
    others = F.filter(F.sequence(first, F.least(first + fanout, runs) - 1), lambda other: other != own)
    asked = blocks.select("group", F.col("block").alias("asking"), "blocks", (F.col("block") % span).alias("place"), F.explode(others).alias("other"))
    held = F.least(F.col("blocks") - F.col("other") * span, F.lit(span))
    asked = asked.select("group", "asking", "other", (F.col("other") * span + F.col("place") % held).alias("block"))
    got = asked.join(blocks.select("group", "block", "node"), ["group", "block"])
    got = got.groupBy("group", F.col("asking").alias("block")).agg(F.sort_array(F.collect_list(F.struct("other", "node"))).alias("run"))

    def beside(keep: Callable[[Column], Column]) -> Column:
        picked = F.transform(F.filter("run", lambda n: keep(n["other"])), lambda n: n["node"])
        return F.coalesce(F.array_join(picked, ""), F.lit(""))

    met = blocks.join(got, ["group", "block"], "left")
    met = met.withColumn("beside", F.struct(beside(lambda o: o < own).alias("before"), beside(lambda o: o > own).alias("after")))
    going = runs > 1
    return met.select(
        "group", "block", "blocks",
        F.when(going, digest(F.col("beside.before"), F.col("node"), F.col("beside.after"))).otherwise(F.col("node")).alias("node"),
        F.when(going, F.concat("upper", F.array("beside"))).otherwise(F.col("upper")).alias("upper"),
    )


def prove(leaves: DataFrame, by: Sequence[str], order: Sequence[str], fanout: int = 2) -> DataFrame:
    """The columns of ``leaves`` with ``tree_root``, the root of the row's tree, and ``proof``.

    ``leaves`` has a column ``leaf`` with hashes. There is one tree for each value of ``by``
    (null is one; a single tree if ``by`` is empty), and its leaves stand in ``order``; equal
    ones in the order of their hashes. In each level, every ``fanout`` consecutive nodes get
    one parent; the last run may be shorter, even a single node.
    """
    height = 1
    while fanout ** (height + 1) <= BLOCK_LEAVES:
        height += 1
    width = fanout**height
    group = F.struct(*by) if by else F.struct(F.lit(0).alias("all"))
    placed = leaves.select(group.alias("group"), F.struct(*order, "leaf").alias("place"), F.struct("*").alias("row"))
    placed = placed.repartitionByRange("group", "place").sortWithinPartitions("group", "place")
    placed = write_and_read(placed.select("group", "row", F.monotonically_increasing_id().alias("seq")), "merkle-leaves")
    placed = placed.withColumn("part", F.shiftright("seq", 33))
    runs = placed.groupBy("group", "part").agg(F.min("seq").alias("first"), F.count("*").alias("n"))  # one row for each partition and group
    all_runs = Window.partitionBy("group")
    runs = runs.select("group", "part", "first", (F.sum("n").over(all_runs.orderBy("part")) - F.col("n")).alias("before"), F.sum("n").over(all_runs).alias("size"))
    block = F.expr(f"(seq - first + before) div {width}")
    blocks = placed.join(runs, ["group", "part"]).select("group", block.alias("block"), "size", "row", "seq")

    kept = T.StructType([f for f in blocks.schema.fields if f.name != "seq"])
    kept = kept.add("node", T.StringType()).add("proof", PROOF)
    hashed = write_and_read(blocks.groupBy("group", "block").applyInArrow(_block_hasher(fanout, height), kept), "merkle-blocks")

    count = F.ceil(F.col("size") / width)
    tops = hashed.groupBy("group", "block", count.alias("blocks")).agg(F.first("node").alias("node"))
    tops = tops.withColumn("upper", F.array().cast(PROOF))
    most = hashed.agg(F.max(count)).first()[0] or 0
    span = 1
    while span < most:
        tops = write_and_read(_exchange(tops, fanout, span), "merkle-round")
        span *= fanout
    return hashed.drop("node").join(tops, ["group", "block"]).select("row.*", F.col("node").alias("tree_root"), F.concat("proof", "upper").alias("proof"))


def manifest(leaves: DataFrame, by: str, order: str, fanout: int = 2) -> DataFrame:
    """The columns of ``leaves`` with ``subroot`` (of its ``by`` group), ``root`` and ``proof`` up to the root.

    See :func:`prove`; the groups' roots are the leaves of the last tree, null first.
    """
    rows = prove(leaves, [by], [order], fanout).withColumnRenamed("tree_root", "subroot")
    # whole rows of one group hold the same root, and only one row of each group moves on
    roots = write_and_read(rows.groupBy(F.col(by).alias("key")).agg(F.first("subroot").alias("leaf")), "merkle-subroots")
    top = prove(roots, [], ["key"], fanout).select("key", F.col("tree_root").alias("root"), F.col("proof").alias("last"))
    joined = rows.join(top, F.col(by).eqNullSafe(F.col("key")))
    return joined.select(*leaves.columns, "subroot", "root", F.concat("proof", "last").alias("proof"))


def tamper_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proves all documents by language, then checks them after a change to every seventh one's ``n_chars``.

    Changed are documents for which 7 divides the CRC-32 of the id; a null stays null.
    """
    docs = read_table(spark, tables_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = leaf_hash(*(F.col(c) + 1 if c == "n_chars" else c for c in fields))
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, changed)
    leaves = write_and_read(docs.select("doc_id", "lang", leaf_hash(*fields).alias("leaf"), tampered.alias("tampered")), "merkle-rows")
    proved = manifest(leaves, by="lang", order="doc_id")
    siblings = F.transform("proof", lambda beside: F.concat(beside["before"], beside["after"]))
    return proved.select(
        "doc_id", "leaf", "subroot", "root",
        digest(F.array_join(siblings, "")).alias("proof_sha256"),
        fold(F.coalesce("tampered", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
