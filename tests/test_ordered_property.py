"""Property test: the range-split ordered statistics equal one-task windows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from emitwise.operators.ordered import ordered_stats

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "a", "a", "b", None]),
        st.one_of(st.none(), st.sampled_from([0.0, 0.0, 1.5, -2.0]), st.floats(-50, 50, allow_nan=False).map(lambda v: float(round(v)))),
    ),
    min_size=1,
    max_size=120,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, descending=st.booleans(), nulls_largest=st.booleans(), partitions=st.sampled_from([2, 4, 9]))
def test_ordered_stats_equal_plain_windows(spark, rows, descending, nulls_largest, partitions):
    df = spark.createDataFrame([(i, g, x, None if i % 7 == 0 else i * 37 % 101) for i, (g, x) in enumerate(rows)], "id long, g string, x double, y int")
    got = ordered_stats(df, ["g"], "x", descending=descending, nulls_largest=nulls_largest, maximum_of="y", partitions=partitions)
    nulls_first = nulls_largest == descending
    x = F.col("x")
    order = (x.desc_nulls_first() if nulls_first else x.desc_nulls_last()) if descending else (
        x.asc_nulls_first() if nulls_first else x.asc_nulls_last()
    )
    w = Window.partitionBy("g").orderBy(order)
    exp = df.select(
        "id",
        F.rank().over(w).alias("r"),
        F.dense_rank().over(w).alias("d"),
        F.max("y").over(w).alias("m"),
        F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"),
    )
    joined = got.join(exp, "id")
    assert joined.where("rank != r or dense_rank != d or group_rows != n or not (running_max <=> m)").count() == 0
    by_rn = Window.partitionBy("g").orderBy("row_number")
    seq = got.select(
        "x", "row_number", "rank", "running_sum", "previous",
        F.lag("x").over(by_rn).alias("px"), F.lag("running_sum").over(by_rn).alias("prs"), F.lag("rank").over(by_rn).alias("prk"),
    )
    bad = seq.where(
        "(row_number = 1 and previous is not null) or (row_number > 1 and (not (previous <=> px) or rank < prk"
        " or abs(coalesce(running_sum, 0) - coalesce(prs, 0) - coalesce(x, 0)) > 1e-9))"
    )
    assert bad.count() == 0
