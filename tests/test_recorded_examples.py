"""Small worked examples with known answers, one per operator family."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from quarry.functions.json import json_field_text, json_string_list, row_json
from quarry.functions.text import double_text
from quarry.functions.udfs import register_staff_functions
from quarry.operators import aggregates as A
from quarry.operators import ml
from quarry.operators.joins import full_theta_join
from quarry.plans import orders, staff, visits


def test_dispersion_of_small_groups(spark):
    df = spark.createDataFrame([("x", 4), ("x", 8), ("x", 12), ("x", 16), ("y", 5), ("y", 5)], "user STRING, cnt INT")
    got = {r.user: tuple(r)[1:] for r in df.groupBy("user").agg(*A.dispersion("cnt")).collect()}
    want = {"x": (math.sqrt(80 / 3), math.sqrt(20), 80 / 3, 20.0), "y": (0.0, 0.0, 0.0, 0.0)}
    for k, vals in want.items():
        assert all(math.isclose(a, b) for a, b in zip(got[k], vals))


def test_geometric_means_of_even_and_odd_numbers(spark):
    df = spark.range(1, 9).select(F.col("id").cast("double").alias("x"), (F.col("id") % 2).alias("g"))
    got = {r.g: r.gm for r in df.groupBy("g").agg(A.geometric_mean("x").alias("gm")).collect()}
    assert math.isclose(got[0], 384**0.25) and math.isclose(got[1], 105**0.25)


def test_sums_with_null_values_and_keys(spark):
    rows = [(5, "acme"), (None, "acme"), (11, "acme"), (None, "zeta"), (3, None), (None, None)]
    df = spark.createDataFrame(rows, "quantity INT, brand STRING")
    got = {r.brand: (r.qty_sum, r.qty_sum_filled) for r in orders.sum_with_null_groups(df).collect()}
    assert got == {"acme": (16, 16), "zeta": (None, 0), None: (3, 3)}


def test_two_level_fold(spark):
    rows = [("p", 9, 0, 0), ("q", 5, 1, 0), ("p", 4, 0, 1), ("q", 7, 1, 1), ("p", 6, 2, 0), ("q", 2, 1, 2)]
    df = spark.createDataFrame(rows, "key STRING, value INT, chunk INT, pos INT").repartition(2)
    got = {r.key: r.folded for r in A.combine_by_key(df, "key", "value", "chunk", "pos").collect()}
    assert got == {"p": "9_@4$6_", "q": "5_@7@2"}


def test_rank_order_and_tiers_of_few_members(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 80.25), ("c", 17.5), ("d", 80.5)], "member_id STRING, price DOUBLE")
    got = sorted(orders.rank_tiers(df).collect(), key=lambda r: r.num)
    assert [r.member_id for r in got] == ["d", "b", "c", "a"] and {r.tier for r in got} == {"E"}


def test_equal_totals_tie_whatever_the_order_of_their_parts(spark):
    rows = [("b", 0.1), ("b", 0.2), ("b", 0.3), ("a", 0.3), ("a", 0.2), ("a", 0.1)]
    df = spark.createDataFrame(rows, "member_id STRING, price DOUBLE").coalesce(1)
    assert [(r.member_id, r.total) for r in orders.top_spenders(df).collect()] == [("a", 0.6), ("b", 0.6)]


def test_new_visitors_per_day(spark):
    rows = [("2024-06-01", u) for u in "pq"] + [("2024-06-02", u) for u in "qrs"] + [("2024-06-04", u) for u in "pst"]
    df = spark.createDataFrame(rows, "d STRING, user_id STRING").select(F.to_timestamp("d").alias("visit_time"), "user_id")
    got = {str(r.day): r.new_visitors for r in visits.new_visitors(df).collect()}
    assert got == {"2024-06-01": 2, "2024-06-02": 2, "2024-06-04": 1}


def test_active_days_count_calendar_days(spark):
    rows = [("m1", "2024-06-01 08:00:00"), ("m1", "2024-06-01 21:30:00"), ("m1", "2024-06-04 00:00:00"), ("m2", "2024-06-02 12:00:00")]
    df = spark.createDataFrame(rows, "member_id STRING, order_time STRING")
    assert {r.member: r.score for r in orders.active_days(df).collect()} == {"m1": 2.0, "m2": 1.0}


def test_name_predicates_and_functions(spark):
    # Made up for the test: an empty and a missing name among plain ones.
    people = [("Edgar", 30), ("Peter", 17), ("Priya", 18), ("Barb", 44), ("", 9), (None, 50)]
    df = spark.createDataFrame([(i, n, a) for i, (n, a) in enumerate(people)], "empid BIGINT, name STRING, age INT")
    r = staff.name_predicate_counts(df).first()
    assert (r.not_null, r.not_empty, r.eq_null, r.like_ar, r.not_like_ar, r.regex_e) == (5, 4, 0, 2, 3, 1)
    register_staff_functions(spark)
    got = {row.empid: (row.name_len, row.is_adult) for row in staff.name_length_adult(spark, df).collect()}
    assert [got[i] for i in range(4)] == [(5, True), (5, False), (5, True), (4, True)]


def test_full_join_on_inequality_has_every_pair(spark):
    left, right = (spark.range(*ends).select(F.col("id").cast("int").alias(name)) for ends, name in (((10, 13), "l"), ((1, 3), "r")))
    got = full_theta_join(left, right, "l", "r").collect()
    assert len(got) == 6 and all(r.l is not None and r.r is not None for r in got)


def test_json_string_or_array_and_encoding(spark):
    cases = {
        '{"k": "low"}': ["low"], '{"k": ["x", "y"]}': ["x", "y"], '{"k": []}': [], '{"k": ["x", null]}': [None], '{"k": [null, null]}': [None],
        '{"k": "low"} and more': [None], '{"k": "low"}] x': [None], '{"k": "low"}} x': [None], '{"k": "low"}, 1': [None], "": [None], ' {"k": "low"} ': ["low"],
    }
    df = spark.createDataFrame([(text,) for text in cases], "value STRING")
    assert {r[0]: r[1] for r in df.select("value", json_string_list("value", "k")).collect()} == cases
    got = {r[0]: r[1] for r in df.select("value", json_field_text("value", "k")).collect()}
    assert got['{"k": "low"}'] == "low" and got['{"k": "low"} and more'] is None
    arr = spark.createDataFrame([([0.5, 3.0],)], "sizes ARRAY<DOUBLE>")
    assert arr.select(row_json("sizes")).first()[0] == '{"sizes":[0.5,3.0]}'


def test_number_text_keeps_every_digit(spark):
    values = [1.23456789012345e-4, 1e-13, 0.00025, 1e7, 39.87, 123456789.125]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x DOUBLE").select(double_text("x")).collect()]
    assert [float(t) for t in got] == values and got[2:] == ["0.00025", "10000000.0", "39.87", "123456789.125"]


def test_correlation_matrices_equal_plain_ones(spark):
    import pandas as pd

    data = pd.DataFrame({"a": [3.0, 1.0, 4.0, 1.0, 5.0, 9.0], "b": [2.0, 7.0, 1.0, 8.0, 2.0, 8.0], "flat": [1.0] * 6})
    df = spark.createDataFrame(data.values.tolist(), "a DOUBLE, b DOUBLE, flat DOUBLE").repartition(3)
    got = {(r.method, r.feature_i, r.feature_j): r.r for r in ml.correlation_rows(df, ["a", "b", "flat"]).collect()}
    for method in ("pearson", "spearman"):
        a, b = (data[c].rank() if method == "spearman" else data[c] for c in "ab")
        assert math.isclose(got[method, "a", "b"], a.corr(b))
        assert math.isnan(got[method, "a", "flat"])


def test_chi_square_per_feature(spark):
    rows = [(0.0, 0.0)] * 3 + [(0.0, 1.0)] + [(1.0, 0.0)] + [(1.0, 1.0)] * 3
    r = ml.chi_square_rows(spark.createDataFrame(rows, "label DOUBLE, a DOUBLE"), ["a"], "label").first()
    assert math.isclose(r.statistic, 2.0) and r.dof == 1 and math.isclose(r.p_value, math.erfc(1.0))


def test_frequency_index_breaks_ties_by_letter(spark):
    df = spark.createDataFrame([(c,) for c in "zxyxzxw"], "category STRING")
    got = {r.category: r.idx for r in ml.frequency_index(df, df, "category", "idx").collect()}
    assert got == {"x": 0.0, "z": 1.0, "w": 2.0, "y": 3.0}


def test_time_dispersion_in_seconds_and_in_days_before_an_anchor(spark):
    df = spark.createDataFrame([("2024-02-01 06:00:00",), ("2024-02-03 06:00:00",), ("2024-02-05 06:00:00",)], "t STRING")
    r = df.agg(*A.time_dispersion(F.to_timestamp("t"), unit="days", anchor="2024-02-10")).first()
    assert math.isclose(r.stddev_pop, math.sqrt(8 / 3))
    assert math.isclose(df.agg(*A.time_dispersion(F.to_timestamp("t"))).first().stddev_samp, 2 * 86400.0)


def test_label_matches_with_distinct_right_keys(spark):
    from quarry.operators.joins import label_matches

    left = spark.createDataFrame([("o1",), ("o3",)], "order_id STRING")
    right = spark.createDataFrame([("o1", "a"), ("o1", "b")], "order_id STRING, item STRING")
    got = sorted(tuple(r) for r in label_matches(left, right, "order_id", "order_id", distinct_right=True).collect())
    assert got == [("o1", 1), ("o3", 0)]


def test_coalesced_compaction(spark, tmp_path):
    from quarry.sources import files

    spark.range(100).repartition(10).write.parquet(str(tmp_path / "src"))
    out = files.compact_files(spark, str(tmp_path / "src"), str(tmp_path / "dst"), "parquet", 3, balanced=False)
    assert out.count() == 100
    assert len(list((tmp_path / "dst").glob("*.parquet"))) == 3


def test_salt_with_a_row_key_is_repeatable(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "o1")], "rid BIGINT, order_id STRING")
    a = {r.rid: r.order_id for r in orders.salt_blank_keys(df, "order_id", row_key="rid").collect()}
    b = {r.rid: r.order_id for r in orders.salt_blank_keys(df.repartition(2), "order_id", row_key="rid").collect()}
    assert a == b and a[3] == "o1" and a[1] != a[2] and a[1].startswith("nomid")


def test_word_count_keeping_empty_tokens(spark):
    from quarry.plans import reviews

    df = spark.createDataFrame([(" a  b ",), ("   ",)], "text STRING")
    got = {r.word: r["count"] for r in reviews.word_count(df, keep_empty=True).collect()}
    assert got == {"": 2, "a": 1, "b": 1}


def test_json_list_missing_as_null(spark):
    df = spark.createDataFrame([('{"x": 1}',), ('{"A": "s"}',)], "value STRING")
    got = [r[0] for r in df.select(json_string_list("value", "A", missing_as_null=True)).collect()]
    assert got == [None, ["s"]]
