"""Window and aggregate operators: examples, edge cases and properties."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators import aggregates as A
from quarry.operators.windows import gap_to_max, global_row_number, lag_lead, top_k_per_group

TOOLS = [
    ("kettle", "kitchen", 40), ("toaster", "kitchen", 55), ("blender", "kitchen", 55), ("whisk", "kitchen", 8),
    ("rake", None, 25), ("spade", None, 31), ("hose", None, 31), ("pot", None, 12), ("trowel", None, 25),
]


def test_top_two_distinct_revenues_keep_ties(spark):
    df = spark.createDataFrame(TOOLS, "tool STRING, room STRING, revenue INT")
    got = top_k_per_group(df, ["room"], [F.col("revenue").desc()], 2)
    assert {r.tool for r in got.collect()} == {"kettle", "toaster", "blender", "rake", "spade", "hose", "trowel"}


def test_gap_to_max_without_a_window(spark):
    df = gap_to_max(spark.createDataFrame(TOOLS, "tool STRING, room STRING, revenue INT"), ["room"], "revenue")
    best = {"kitchen": 55, None: 31}
    assert {r.tool: r.gap for r in df.collect()} == {tool: best[room] - revenue for tool, room, revenue in TOOLS}
    assert "Window" not in df._jdf.queryExecution().executedPlan().toString()


def test_lag_default_and_lead(spark):
    df = spark.createDataFrame([(1, 7.5), (2, 3.0), (3, 12.25), (4, 12.25)], "day INT, volume DOUBLE")
    got = [tuple(r) for r in lag_lead(df, "volume", ["day"], lag_default=0.0).orderBy("day").select("prev", "next").collect()]
    assert got == [(0.0, 3.0), (7.5, 12.25), (3.0, 12.25), (12.25, None)]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=5)), max_size=60))
def test_global_row_number_equals_plain_window(spark, scores):
    rows = [(f"m{i:03d}", s) for i, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "member STRING, score INT").repartition(3)
    order = [F.col("score").desc_nulls_last(), F.col("member").asc()]
    got = {r.member: r.num for r in global_row_number(df, order, "num").collect()}
    want = {r.member: r.n for r in df.select("member", F.row_number().over(Window.orderBy(*order)).alias("n")).collect()}
    assert got == want


def test_global_row_number_plan_has_no_single_partition_window(spark):
    df = spark.range(1000).selectExpr("id", "id % 7 AS s")
    plan = global_row_number(df, [F.col("s").desc(), F.col("id")])._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_prefixed_and_plain_string_aggregates(spark):
    # Made-up harvests: two crops picked on one morning, a bed without a name for its crop.
    picked = spark.createDataFrame(
        [("north bed", "leek", 8), ("north bed", "chard", 6), ("north bed", "kale", 6), ("pots", "basil", 7), ("trench", None, 5)],
        "bed STRING, crop STRING, hour INT",
    )
    joined = picked.groupBy("bed").agg(
        A.prefixed_string_agg("crop", "/", ["hour", "crop"]).alias("marked"), A.string_agg("crop", ";", ["crop"]).alias("plain")
    )
    assert {r.bed: (r.marked, r.plain) for r in joined.collect()} == {
        "north bed": ("/chard/kale/leek", "chard;kale;leek"), "pots": ("/basil", "basil"), "trench": ("/null", ""),
    }


def test_combine_by_key_example(spark):
    rows = [(7, "202603", 1, 1), (7, "202603", 2, 2), (7, "202604", 1, 3), (8, "202604", 5, 9)]
    df = spark.createDataFrame(rows, "gid BIGINT, month STRING, id BIGINT, v BIGINT").repartition(3)
    got = {r.gid: r.folded for r in A.combine_by_key(df, "gid", "v", "month", "id").collect()}
    assert got == {7: "1_@2$3_", 8: "9_"}


def test_geometric_mean_edge_cases(spark):
    rows = [("a", 2.0), ("a", 8.0), ("b", 0.0), ("b", 5.0), ("c", -2.0), ("c", 8.0), ("d", -2.0), ("d", -8.0),
            ("e", None), ("f", 1e300), ("f", 1e300)]
    df = spark.createDataFrame(rows, "k STRING, x DOUBLE")
    got = {r.k: r.gm for r in df.groupBy("k").agg(A.geometric_mean("x").alias("gm")).collect()}
    assert math.isclose(got["a"], 4.0)
    assert got["b"] == 0.0
    assert math.isnan(got["c"])
    assert math.isclose(got["d"], 4.0)
    assert got["e"] is None
    assert math.isclose(got["f"], 1e300, rel_tol=1e-9)


def test_aligned_lists_keep_null_positions(spark):
    df = spark.createDataFrame([("o1", "t1", None, 2), ("o1", "t0", "i1", None)], "o STRING, t STRING, item STRING, q INT")
    r = df.groupBy("o").agg(*A.aligned_lists(["t"], ["item", "q"])).collect()[0]
    assert r["item"] == ["i1", None] and r["q"] == [None, 2]


def test_latest_row_prefers_greater_order_then_keeps_row_whole(spark):
    df = spark.createDataFrame([(1, 5, "x"), (1, 7, "y"), (2, None, "z"), (2, 1, "w")], "k INT, v INT, s STRING")
    got = {r.k: (r.v, r.s) for r in A.latest_row(df, ["k"], [F.col("v").isNotNull(), F.col("v")]).collect()}
    assert got == {1: (7, "y"), 2: (1, "w")}


def test_conditional_ratio_counts_null_as_no_match(spark):
    df = spark.createDataFrame([("u1", 120.0), ("u1", None), ("u2", 100.0)], "m STRING, p DOUBLE")
    got = {r.m: r.s for r in df.groupBy("m").agg(A.conditional_ratio(F.col("p") == 120.0).alias("s")).collect()}
    assert got == {"u1": 0.5, "u2": 0.0}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.integers(0, 4)), max_size=80))
def test_group_row_number_equals_partitioned_row_number(spark, rows):
    from quarry.operators.windows import group_row_number

    data = [(k, t, i) for i, (k, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "k STRING, t INT, id INT").repartition(3)
    order = [F.col("t").asc(), F.col("id").asc()]
    got = {r.id: r.seq for r in group_row_number(df, ["k"], order).collect()}
    w = Window.partitionBy("k").orderBy(*order)
    want = {r.id: r.n for r in df.select("id", F.row_number().over(w).alias("n")).collect()}
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2"]), st.sampled_from(["m1", "m2", "m3"]), st.integers(0, 99)), max_size=30))
def test_two_level_fold_equals_python_fold(spark, rows):
    data = [(k, m, i, v) for i, (k, m, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k STRING, m STRING, id INT, v INT").repartition(3)
    got = {r.k: r.folded for r in A.combine_by_key(df, "k", "v", "m", "id").collect()}
    want = {}
    for k in {r[0] for r in data}:
        chunks = []
        for m in sorted({r[1] for r in data if r[0] == k}):
            vals = [str(r[3]) for r in sorted(data, key=lambda r: r[2]) if r[0] == k and r[1] == m]
            chunks.append(vals[0] + "_" + "".join("@" + v for v in vals[1:]))
        want[k] = "$".join(chunks)
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-50, max_value=50, allow_nan=False)), max_size=12))
def test_geometric_mean_equals_python(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x DOUBLE")
    got = df.agg(A.geometric_mean("x")).first()[0]
    vals = [x for x in xs if x is not None]
    if not vals:
        assert got is None
    elif any(x == 0 for x in vals):
        assert got == 0.0
    elif sum(1 for x in vals if x < 0) % 2 == 1:
        assert math.isnan(got)
    else:
        want = math.exp(sum(math.log(abs(x)) for x in vals) / len(vals))
        assert math.isclose(got, want, rel_tol=1e-9)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2", None]), st.integers(0, 5)), max_size=40))
def test_top_k_with_ties_equals_python(spark, rows):
    data = [(g, v, i) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g STRING, v INT, id INT").repartition(3)
    got = sorted(r.id for r in top_k_per_group(df, ["g"], [F.col("v").desc()], 2).collect())
    want = []
    for g in {r[0] for r in data}:
        top = sorted({r[1] for r in data if r[0] == g}, reverse=True)[:2]
        want += [r[2] for r in data if r[0] == g and r[1] in top]
    assert got == sorted(want)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 9)), max_size=30))
def test_latest_row_equals_python(spark, rows):
    df = spark.createDataFrame(rows, "k STRING, ver INT, payload INT").repartition(3)
    got = {r.k: (r.ver, r.payload) for r in A.latest_row(df, ["k"], [F.col("ver").isNotNull(), F.col("ver")]).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == k]
        want[k] = max(((r[1] is not None, r[1] if r[1] is not None else -1, r[2]) for r in mine))
        want[k] = (want[k][1] if want[k][0] else None, want[k][2])
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["o1", "o2"]), st.one_of(st.none(), st.sampled_from(["i1", "i2", "i3"])), st.integers(0, 3)), max_size=25))
def test_string_aggregates_equal_python(spark, rows):
    df = spark.createDataFrame(rows, "o STRING, item STRING, t INT").repartition(3)
    out = df.groupBy("o").agg(
        A.string_agg("item", ",", ["item"]).alias("plain"),
        A.prefixed_string_agg("item", "|", ["t", "item"]).alias("prefixed"),
    )
    got = {r.o: (r.plain, r.prefixed) for r in out.collect()}
    want = {}
    for o in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == o]
        plain = ",".join(sorted(r[1] for r in mine if r[1] is not None))
        ordered = sorted(mine, key=lambda r: (r[2], r[1] is not None, r[1] or ""))
        prefixed = "".join("|" + (r[1] if r[1] is not None else "null") for r in ordered)
        want[o] = (plain, prefixed)
    assert got == want


def test_running_totals_per_group_and_over_the_table(spark):
    from quarry.operators.windows import running_totals

    rows = [(k, i, i % 5 or None) for i in range(200) for k in (["hot"] if i % 3 else ["a", None])]
    df = spark.createDataFrame(rows, "k STRING, i INT, n INT").repartition(7)
    for keys in (["k"], []):
        sums, want = {}, []
        for k, i, n in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1])):
            group = k if keys else 0
            want.append((k, i, sums.get(group, (0, 0))))
            sums[group] = tuple(a + b for a, b in zip(sums.get(group, (0, 0)), (1, n or 0)))
        order = [F.col("i")] if keys else [F.col("k").asc_nulls_first(), F.col("i")]
        found = running_totals(df, keys, order, {"place": F.lit(1), "total": F.col("n")}).collect()
        assert {(r.k, r.i, (r.place, r.total), (r.place_total, r.total_total)) for r in found} == {(k, i, before, sums[k if keys else 0]) for k, i, before in want}
    assert running_totals(df.limit(0), ["k"], [F.col("i")], {"place": F.lit(1)}).count() == 0
