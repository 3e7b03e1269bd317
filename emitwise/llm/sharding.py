"""Sharding by balanced label propagation.

Documents start in shards dealt by a hash, as far as these have room. In each round, linked documents vote for the
shard that most of them are in and move there as far as its quota allows, so links that
cross shards get few. Last, rows beyond an even count move to shards that lack some,
rows without links first, and every row gets its place in its shard.

Groups of more than a quarter of a shard get their seats first, the largest before the
others, each in a shard that has room for all of it. Only a group that fits nowhere is split,
into as few parts as there is room for. Seated rows take no part in the votes, which keeps
every step free of hot keys.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emitwise.llm.storage import write_and_read
from emitwise.sources.tables import read_table

ROUNDS = 5
ROWS_IN_ORDER = 2000
LOTS = 1 << 20


def _at(values: list, index: Column) -> Column:
    """The entry for each row's shard; ``values`` has one for every shard."""
    return F.get(F.array(*map(F.lit, values)), index)


def plan_seats(sizes: list[int], quota: list[int]) -> list[list[tuple[int, int]]]:
    """For each group, largest first, the shards that take it and how many of its rows."""
    room, seats = list(quota), []
    for size in sizes:
        parts = []
        while size:
            fits = [s for s, free in enumerate(room) if free >= size]
            shard = min(fits, key=room.__getitem__) if fits else max(range(len(room)), key=room.__getitem__)
            taken = min(size, room[shard])
            parts.append((shard, taken))
            room[shard] -= taken
            size -= taken
        seats.append(parts)
    return seats


def _seat_large_groups(rows: DataFrame, shards: int, total: int) -> DataFrame:
    """Adds ``seat``, the shard of rows in large groups, and ``unit``: the group of other rows."""
    # at most four groups for each shard are that large
    large = rows.groupBy("group").count().where((F.col("count") > 1) & (F.col("count") * 4 * shards > total)).collect()
    large.sort(key=lambda r: (-r["count"], r["group"]))
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    seats = []
    for row, parts in zip(large, plan_seats([r["count"] for r in large], quota), strict=True):
        until = [round(LOTS * n / row["count"]) for n in accumulate(n for _, n in parts)]
        seats.append((row["group"], until, [s for s, _ in parts]))
    kind = rows.schema["group"].dataType.simpleString()
    planned = rows.sparkSession.createDataFrame(seats, f"`group` {kind}, until array<long>, seats array<int>")
    lot = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(LOTS))
    seat = F.get("seats", F.size(F.filter("until", lambda until: until <= lot)))
    seated = rows.join(F.broadcast(planned), "group", "left").withColumn("seat", seat).drop("until", "seats")
    return seated.withColumn("unit", F.when(F.col("seat").isNull(), F.xxhash64("group")).otherwise(F.xxhash64("doc_id")))


def _counts(rows: DataFrame, by: str, shards: int) -> list[int]:
    """Rows for each shard."""
    found = {r[0]: r[1] for r in rows.groupBy(by).count().collect()}
    return [found.get(s, 0) for s in range(shards)]


def propagate(rows: DataFrame, shards: int, total: int) -> DataFrame:
    """Moves linked rows (same ``unit``) towards each other's shards; adds ``shard`` and ``linked``. Rows with a ``seat`` stay there."""
    members = F.count("*")
    # other rows start where the seated ones leave room
    free = [max(0.0, total / shards - n) for n in _counts(rows.where("seat IS NOT NULL"), "seat", shards)]
    until = F.array(*(F.lit(round(LOTS * n / (sum(free) or 1))) for n in accumulate(free)))
    start = F.size(F.filter(until, lambda end: end <= F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(LOTS))))
    votes = rows.withColumn("shard", F.coalesce("seat", F.least(start, F.lit(shards - 1))))
    linked = votes.where("seat IS NULL").groupBy("unit").agg(members.alias("members")).where("members > 1")
    votes = write_and_read(votes.join(linked, "unit", "left").withColumn("linked", F.col("members").isNotNull() | F.col("seat").isNotNull()).drop("members"), "shard-labels")
    for turn in range(ROUNDS):
        polled = votes.where("linked AND seat IS NULL").groupBy("unit", "shard").agg(members.alias("votes"))
        best = polled.groupBy("unit").agg(F.max(F.struct("votes", F.hash("unit", "shard"), "shard"))["shard"].alias("wanted"))
        moving = votes.join(best, "unit", "left").withColumn("wanted", F.coalesce("seat", "wanted", "shard"))
        load = _counts(votes.where("linked"), "shard", shards)  # rows without links make room in the end
        inflow = _counts(moving.where("wanted <> shard"), "wanted", shards)
        outflow = _counts(moving.where("wanted <> shard"), "shard", shards)
        room = [max(0.0, 1.1 * total / shards - have + out) for have, out in zip(load, outflow, strict=True)]
        open_part = [min(1.0, r / i) if i else 1.0 for r, i in zip(room, inflow, strict=True)]
        # all rows of a unit draw the same lot, so a unit moves as one
        lot = F.pmod(F.xxhash64("unit", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
        moved = F.when(lot < _at(open_part, F.col("wanted")), F.col("wanted")).otherwise(F.col("shard"))
        votes = write_and_read(moving.withColumn("shard", moved).drop("wanted"), "shard-labels")
    return votes


def shard_rows(rows: DataFrame, shards: int) -> DataFrame:
    """Puts rows (``doc_id``, ``group``, more columns) into shards of even counts; equal ``group`` values are links.

    Adds ``shard`` and ``slot`` (0, 1, ... without gaps in each shard). Counts differ by one
    at most. With fewer rows than shards, some shards stay empty. Rows without a group must
    have a value of their own there.
    """
    given = F.struct(*[c for c in rows.columns if c not in ("shard", "slot")])  # apart, so that no name clashes
    rows = rows.select("doc_id", "group", given.alias("row"))
    total = rows.count()
    placed = propagate(_seat_large_groups(rows, shards, total), shards, total)
    # place in the shard, seated and then linked rows first: ordered in small runs, with the sizes of earlier runs added
    runs = max(1, total // (shards * ROWS_IN_ORDER))
    run = F.when(F.col("seat").isNotNull(), 0).when(F.col("linked"), runs).otherwise(2 * runs) + F.pmod(F.xxhash64("unit", F.lit(2)), F.lit(runs))
    placed = placed.withColumn("run", run)
    earlier = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "run").count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")
    in_run = F.row_number().over(Window.partitionBy("shard", "run").orderBy("unit", "doc_id")) - 1
    ranked = placed.withColumn("in_run", in_run).join(write_and_read(starts, "shard-runs"), ["shard", "run"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("in_run")).drop("before", "in_run", "run", "linked", "unit", "seat")

    load = _counts(placed, "shard", shards)
    fullest = sorted(range(shards), key=lambda s: -load[s])[: total % shards]
    quota = [total // shards + (s in fullest) for s in range(shards)]
    beyond = [max(0, have - most) for have, most in zip(load, quota, strict=True)]
    lacking = [max(0, most - have) for have, most in zip(load, quota, strict=True)]
    beyond_before = [0, *accumulate(beyond)][:-1]
    lacking_until = list(accumulate(lacking))
    lacking_before = [0, *lacking_until][:-1]
    stays = F.col("rank") < _at(quota, F.col("shard"))
    nth = F.col("rank") - _at(quota, F.col("shard")) + _at(beyond_before, F.col("shard"))
    new_shard = F.size(F.filter(F.array(*map(F.lit, lacking_until)), lambda until: until <= F.col("nth")))
    moved = ranked.withColumn("nth", F.when(~stays, nth)).withColumn("new_shard", F.when(~stays, new_shard))
    new_slot = _at(load, F.col("new_shard")) + F.col("nth") - _at(lacking_before, F.col("new_shard"))
    return moved.select(
        "row.*",
        F.coalesce("new_shard", "shard").cast("int").alias("shard"),
        F.coalesce(new_slot, "rank").cast("long").alias("slot"),
    )


def sharding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Puts all documents into 40 shards of even counts, equal texts together where they fit."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group")
    )
    placed = shard_rows(write_and_read(rows, "shard-rows"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
