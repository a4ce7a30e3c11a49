"""Join operators against brute-force answers."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators.joins import full_join_keep_empty, full_theta_join, label_matches
from quarry.operators.ranges import range_join, sweep_join

VALUES = st.one_of(st.none(), st.integers(min_value=0, max_value=255))


def brute_range(points, ranges, closed):
    out = []
    for pid, v in points:
        for rid, lo, hi in ranges:
            if v is None or lo is None or hi is None:
                continue
            ok_lo = v >= lo if closed in ("both", "left") else v > lo
            ok_hi = v <= hi if closed in ("both", "right") else v < hi
            if ok_lo and ok_hi:
                out.append((pid, rid))
    return sorted(out)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    points=st.lists(VALUES, max_size=30),
    ranges=st.lists(st.tuples(VALUES, VALUES), max_size=12),
    closed=st.sampled_from(["neither", "both", "left", "right"]),
)
def test_range_join_equals_nested_loop(spark, points, ranges, closed):
    # Small bins and fanout so that narrow and wide ranges land on different levels.
    p = [(i, v) for i, v in enumerate(points)]
    r = [(j, lo, hi) for j, (lo, hi) in enumerate(ranges)]
    pdf = spark.createDataFrame(p, "pid INT, v BIGINT")
    rdf = spark.createDataFrame(r, "rid INT, lo BIGINT, hi BIGINT")
    got = range_join(pdf, rdf, "v", "lo", "hi", closed=closed, bin_bits=2, fanout_bits=2)
    rows = sorted((row.pid, row.rid) for row in got.select("pid", "rid").collect())
    assert rows == brute_range(p, r, closed)


def test_range_join_repeats_points_and_nested_ranges(spark):
    pdf = spark.createDataFrame([(1, 50), (2, 50), (3, 10), (4, 100)], "pid INT, v BIGINT")
    # 10 and 100 sit on bounds and fall outside with exclusive bounds; 50 is in two nested ranges.
    rdf = spark.createDataFrame([(1, 10, 100), (2, 40, 60), (3, None, 90)], "rid INT, lo BIGINT, hi BIGINT")
    got = sorted((r.pid, r.rid) for r in range_join(pdf, rdf, "v", "lo", "hi").collect())
    assert got == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_range_join_plans_no_nested_loop(spark):
    pdf = spark.range(100).selectExpr("id AS pid", "id * 7 AS v")
    rdf = spark.createDataFrame([(1, 10, 300)], "rid INT, lo BIGINT, hi BIGINT")
    plan = range_join(pdf, rdf, "v", "lo", "hi")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "BroadcastHashJoin" in plan


def test_full_theta_join_matches_definition(spark):
    sites = spark.createDataFrame([("a",), ("b",)], "site STRING")
    refs = spark.createDataFrame([("a",), ("c",)], "referrer STRING")
    got = sorted(tuple(r) for r in full_theta_join(sites, refs, "site", "referrer").collect())
    assert got == [("a", "c"), ("b", "a"), ("b", "c")]
    only_equal = spark.createDataFrame([("a",)], "referrer STRING")
    got = sorted((tuple(r) for r in full_theta_join(sites, only_equal, "site", "referrer").collect()), key=repr)
    assert got == sorted([("a", None), ("b", "a")], key=repr)
    empty = spark.createDataFrame([], "referrer STRING")
    got = sorted((tuple(r) for r in full_theta_join(sites, empty, "site", "referrer").collect()), key=repr)
    assert got == sorted([("a", None), ("b", None)], key=repr)


def test_label_matches_marks_null_item_match(spark):
    orders = spark.createDataFrame([("o1", "u1"), ("o3", "u2"), (None, "u3")], "order_id STRING, member_id STRING")
    lines = spark.createDataFrame([("o1", None), ("o1", "i2")], "order_id STRING, item_id STRING")
    got = sorted((tuple(r) for r in label_matches(orders, lines, "order_id", "order_id").select("order_id", "item_id", "matched").collect()), key=repr)
    assert got == sorted([(None, None, 0), ("o1", None, 1), ("o1", "i2", 1), ("o3", None, 0)], key=repr)


def test_full_join_keep_empty(spark):
    left = spark.createDataFrame([(5.0,)], "a DOUBLE")
    right = spark.createDataFrame([], "b DOUBLE")
    assert [tuple(r) for r in full_join_keep_empty(left, right).collect()] == [(5.0, None)]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    points=st.lists(VALUES, max_size=30),
    ranges=st.lists(st.tuples(VALUES, VALUES), max_size=12),
)
def test_range_join_with_bins_from_typical_width(spark, points, ranges):
    p = [(i, v) for i, v in enumerate(points)]
    r = [(j, lo, hi) for j, (lo, hi) in enumerate(ranges)]
    pdf = spark.createDataFrame(p, "pid INT, v BIGINT")
    rdf = spark.createDataFrame(r, "rid INT, lo BIGINT, hi BIGINT")
    got = range_join(pdf, rdf, "v", "lo", "hi", fanout_bits=2)
    rows = sorted((row.pid, row.rid) for row in got.select("pid", "rid").collect())
    assert rows == brute_range(p, r, "neither")


def test_semi_join_on_aggregate_keeps_detail_rows_of_qualifying_keys(spark):
    from pyspark.sql import functions as F

    from quarry.operators.joins import semi_join_on_aggregate

    detail = spark.createDataFrame([("i1", "u1"), ("i1", "u2"), ("i2", "u1"), ("i1", "u1")], "item STRING, member STRING")
    qualifying = detail.groupBy("item").agg(F.count_distinct("member").alias("n")).where("n > 1")
    got = sorted(tuple(r) for r in semi_join_on_aggregate(detail, qualifying, ["item"]).collect())
    assert got == [("i1", "u1"), ("i1", "u1"), ("i1", "u2")]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    points=st.lists(VALUES, max_size=40),
    ranges=st.lists(st.tuples(VALUES, VALUES), max_size=12),
    closed=st.sampled_from(["neither", "both", "left", "right"]),
)
def test_range_join_without_a_broadcast(spark, points, ranges, closed):
    # Half of the points have one value, which fills several cells.
    p = [(i, v if i % 2 else 100) for i, v in enumerate(points)]
    r = [(j, lo, hi) for j, (lo, hi) in enumerate(ranges)]
    pdf, rdf = spark.createDataFrame(p, "pid INT, v BIGINT"), spark.createDataFrame(r, "rid INT, lo BIGINT, hi BIGINT")
    got = range_join(pdf, rdf, "v", "lo", "hi", closed=closed, broadcast_max_bytes=-1, cell_rows=5)
    assert sorted((row.pid, row.rid) for row in got.select("pid", "rid").collect()) == brute_range(p, r, closed)


def test_sweep_copies_ranges_only_to_the_cells_they_cross(spark):
    points = spark.range(1000).selectExpr("id AS pid", "IF(id < 500, 7, id) AS v")
    narrow = [(j, 500 + j, 500 + j) for j in range(0, 500, 2)]
    swept = sweep_join(points, spark.createDataFrame(narrow, "rid INT, first BIGINT, last BIGINT"), "v", "first", "last", cell_rows=50)
    assert swept.count() == 250
    plan = swept._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and "NestedLoop" not in plan
    hot = spark.createDataFrame([(0, 7, 7), (1, 0, 2000)], "rid INT, first BIGINT, last BIGINT")
    assert sweep_join(points, hot, "v", "first", "last", cell_rows=50).count() == 1500


def test_broadcasts_are_sized_in_bytes(spark):
    from quarry.operators.joins import broadcast_if_small

    wide = spark.createDataFrame([("x" * 5000,)] * 3, "text STRING")
    assert broadcast_if_small(wide, 20_000)[1] and not broadcast_if_small(wide, 10_000)[1]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ranges=st.lists(st.tuples(VALUES, VALUES), max_size=8), cells=st.sampled_from([1, 7, 300]))
def test_coverage_gaps_are_the_runs_without_a_range(spark, ranges, cells):
    from quarry.operators.ranges import coverage_gaps

    free = [i for i in range(10, 201) if not any(a is not None and b is not None and a <= i <= b for a, b in ranges)]
    runs = [(i, next(j for j in range(i, 202) if j + 1 not in free)) for i in free if i - 1 not in free]
    found = coverage_gaps(spark.createDataFrame(ranges, "a BIGINT, b BIGINT"), "a", "b", 10, 200, cells)
    assert sorted(map(tuple, found.collect())) == runs


def test_linked_groups_follow_chains_and_stars(spark):
    import random

    from quarry.operators.graph import linked_groups

    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 230)]
    pairs = [*chain, *star, (229, 230), (5, 5), (300, 301), (301, 300), (300, 301)]
    random.Random(1).shuffle(pairs)
    found = {r.node: r.group for r in linked_groups(spark.createDataFrame(pairs, "a BIGINT, b BIGINT")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 231)]} | {300: 300, 301: 300}
    assert linked_groups(spark.createDataFrame([], "a BIGINT, b BIGINT")).count() == 0


def test_linked_groups_send_no_table_through_the_driver(spark, monkeypatch):
    from quarry.operators import graph

    plans, keep = [], graph.reliable_checkpoint

    def kept(df):
        out = keep(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(graph, "reliable_checkpoint", kept)
    graph.linked_groups(spark.range(50).selectExpr("id AS a", "id + 1 AS b"))
    assert len(plans) > 2 and "SortMergeJoin" in plans[1] and not any("Broadcast" in p for p in plans)
