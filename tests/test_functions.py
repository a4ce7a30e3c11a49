"""Column functions: strict parsing, number text, JSON fields, SQL functions."""

from __future__ import annotations

import json

from quarry.functions.json import json_string_list
from quarry.functions.parsing import day_of, digits_to_long, parse_ipv4, strict_timestamp
from quarry.functions.text import double_text
from quarry.functions.udfs import register_staff_functions


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr("x")).collect()]


def test_parse_ipv4_forms(spark):
    values = ["1.2.3.4", " 10.0.0.1 ", "16909060", "4294967295", "4294967296", "256.1.2.3", "10.0.0",
              "unknown", None, "", "0.0.0.0", "1.2.3.4.5", "01.2.3.4"]
    got = one_col(spark, values, "STRING", parse_ipv4)
    assert got == [16909060, 167772161, 16909060, 4294967295, None, None, None, None, None, None, 0, None, 16909060]


def test_strict_timestamp_rejects_other_layouts(spark):
    values = ["2026-03-01 00:13:01", "2026/03/01 01:04:02", "", "N/A", None, "2026-02-30 10:00:00",
              "2026-03-01 24:00:00", "2026-03-01T00:13:01", "2026-03-01 00:13:01 "]
    got = one_col(spark, values, "STRING", strict_timestamp)
    assert [g is not None for g in got] == [True] + [False] * 8


def test_day_of_accepts_two_layouts(spark):
    got = one_col(spark, ["2026-03-14", "2026-03-14 23:59:59", "2026-3-14", None, "x"], "STRING", day_of)
    assert [str(g) if g else None for g in got] == ["2026-03-14", "2026-03-14", None, None, None]


def test_digits_to_long(spark):
    got = one_col(spark, [" 1000455 ", "guest", "", None, "99999999999999999999999", "12a"], "STRING", digits_to_long)
    assert got == [1000455, None, None, None, None, None]


def test_double_text_shortest_with_fraction_digit(spark):
    values = [100.0, 39.87, -724.19, 0.0, 1e7, 12345678.0, 5e-4, 0.001, 0.2, None]
    got = one_col(spark, values, "DOUBLE", double_text)
    assert got == ["100.0", "39.87", "-724.19", "0.0", "10000000.0", "12345678.0", "0.0005", "0.001", "0.2", None]


def test_json_string_list_shapes(spark):
    values = ['{"genre": ["a","b"]}', '{"genre": "x", "lang": "x5"}', '{genre: comedy', '{"rating": 3}',
              '{"genre": null}', '{"genre": []}', '{"genre": 5}', "[1]", None]
    got = one_col(spark, values, "STRING", lambda c: json_string_list(c, "genre"))
    assert got == [["a", "b"], ["x"], [None], [None], [None], [], [None], [None], [None]]


def python_genres(text):
    """The genre field read with the json module, as a second opinion."""
    try:
        obj = json.loads(text) if text is not None else None
    except ValueError:
        return [None]
    if not isinstance(obj, dict):
        return [None]
    g = obj.get("genre")
    if isinstance(g, str):
        return [g]
    if isinstance(g, list) and all(isinstance(x, str) for x in g):
        return g
    return [None]


def test_media_genres_match_python_reading(spark, odd_root):
    from quarry.plans.media import media_genres_normalized_job

    got = sorted((repr((r.doc_id, r.version, r.genres)) for r in media_genres_normalized_job(spark, odd_root).collect()))
    raw = spark.read.parquet(f"{odd_root}/media_docs.parquet").collect()
    want = sorted(repr((r.doc_id, r.version, python_genres(r.genre_json))) for r in raw)
    assert got == want


def test_staff_sql_functions(spark):
    register_staff_functions(spark)
    got = spark.sql("SELECT name_len('héllo wörld'), name_len(''), name_len(NULL), is_adult(18), is_adult(17), is_adult(NULL)").collect()[0]
    assert tuple(got) == (11, 0, None, True, False, None)


def test_a_trailing_newline_is_not_a_strict_timestamp(spark):
    from quarry.functions.parsing import is_strict_timestamp

    rows = spark.createDataFrame([("2026-03-01 10:00:00",), ("2026-03-01 10:00:00\n",)], "t STRING")
    assert [r[0] for r in rows.select(is_strict_timestamp("t")).collect()] == [True, False]


def test_text_of_white_space_has_no_tokens(spark):
    from quarry.operators.ml import tokens

    rows = spark.createDataFrame([("   ",), ("",), ("A b ",), (None,)], "t STRING")
    assert [r[0] for r in rows.select(tokens("t")).collect()] == [[], [""], ["a", "b"], None]


def test_utc_day_ignores_the_session_zone(spark):
    from quarry.functions.dates import utc_day

    rows = spark.sql("SELECT timestamp_seconds(86400 * 10 - 1) AS t")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        assert str(rows.select(utc_day("t")).first()[0]) == "1970-01-10"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_epoch_text_is_utc_in_every_session_zone(spark):
    from quarry.functions.dates import epoch_text
    from quarry.session import session_settings

    rows = [(0, "1970-01-01 00:00:00"), (-1, "1969-12-31 23:59:59"), (1772937000, "2026-03-08 02:30:00"), (None, None)]
    df = spark.createDataFrame(rows, "s BIGINT, want STRING")
    for zone in ("UTC", "America/New_York"):
        with session_settings(spark, {"spark.sql.session.timeZone": zone}):
            assert all(r.want == r.got for r in df.withColumn("got", epoch_text("s")).collect())
