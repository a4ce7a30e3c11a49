"""Sequences on small made-up rows and, for country hops, against a plain loop over the given logins."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest

from quarry.plans import sequences as Q
from quarry.plans.logins import geolocate_logins_job


def _hops(rows):
    stops = {}
    for r in rows:
        if r.account_id is not None and r.country is not None and r.country.strip(" "):
            stops.setdefault((r.account_id, r.logtime), set()).add(r.country)
    found, last = set(), {}
    for (account, text), countries in sorted(stops.items()):
        at = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        if account in last:
            text0, at0, before = last[account]
            if at - at0 <= timedelta(hours=1) and not before & countries:
                found |= {(account, text0, a, text, b) for a in before for b in countries}
        last[account] = text, at, countries
    return found


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_country_hops_equal_a_plain_loop(spark, request, which):
    located = geolocate_logins_job(spark, request.getfixturevalue(which))
    found = [tuple(r) for r in Q.login_country_hops(located).collect()]
    assert len(found) == len(set(found)) and set(found) == _hops(located.collect())


def test_country_hops_at_the_edges_of_an_hour(spark):
    rows = [("2026-01-01 00:59:59", 1, "A"), ("2026-01-01 01:59:59", 1, "B"), ("2026-01-01 03:00:00", 1, "C"), ("2026-01-01 03:00:00", 1, "D"),
            ("2026-01-01 03:10:00", 1, "D"), ("2026-01-01 03:20:00", 1, " "), ("2026-01-01 03:30:00", 1, "E"), ("2026-01-01 03:30:00", None, "F")]
    located = spark.createDataFrame(rows, "logtime STRING, account_id BIGINT, country STRING")
    found = {(r.from_country, r.to_country) for r in Q.login_country_hops(located).collect()}
    assert found == {("A", "B"), ("D", "E")}


def _rows_shuffled(plan):
    """Rows that each shuffle of a plan wrote when it ran, the last one first."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _rows_shuffled(plan.executedPlan())
    inner = [plan.plan()] if "QueryStage" in plan.nodeName() else [plan.children().apply(k) for k in range(plan.children().size())]
    own = [plan.metrics().apply("shuffleRecordsWritten").value()] if plan.nodeName() == "Exchange" else []
    return own + [n for p in inner for n in _rows_shuffled(p)]


def test_country_hops_cross_periods_but_few_stops_are_sent_twice(spark):
    start, random = datetime(1969, 12, 31, 12, tzinfo=timezone.utc), np.random.default_rng(4)
    times = [f"{start + timedelta(seconds=int(s)):%Y-%m-%d %H:%M:%S}" for s in (random.integers(0, 96, 1200) * 900 + random.integers(-1, 2, 1200))]
    rows = [(t, int(a) or None, c) for t, a, c in zip(times, random.integers(0, 6, 1200), random.choice(["A", "B", "C", " ", ""], 1200), strict=True)]
    located = spark.createDataFrame(rows + rows[:50] + [(times[0], 1, None)], "logtime STRING, account_id BIGINT, country STRING")
    hops = Q.login_country_hops(located)
    found = [tuple(r) for r in hops.collect()]
    assert len(found) == len(set(found)) > 100 and set(found) == _hops(located.collect())
    stops = located.where("account_id IS NOT NULL AND trim(country) != ''").select("account_id", "logtime").distinct().count()
    assert stops < _rows_shuffled(hops._jdf.queryExecution().executedPlan())[0] < 1.5 * stops


def test_repeated_logins_are_merged_before_they_are_shuffled(spark):
    rows = [("2026-01-01 00:00:00", 1, "A")] * 5000 + [("2026-01-01 00:10:00", 1, "B")]
    hops = Q.login_country_hops(spark.createDataFrame(rows, "logtime STRING, account_id BIGINT, country STRING").coalesce(2))
    assert [tuple(r) for r in hops.collect()] == [(1, "2026-01-01 00:00:00", "A", "2026-01-01 00:10:00", "B")]
    assert max(_rows_shuffled(hops._jdf.queryExecution().executedPlan())) < 10


def test_sessions_run_past_midnight_and_keep_views_without_time(spark):
    start = datetime(2026, 1, 1, 23, 40, tzinfo=timezone.utc)
    rows = [("u", s, start + timedelta(minutes=m)) for s, m in [("a", 0), ("b", 30), ("a", 60), ("a", 91)]] + [("u", "a", None), ("u", "b", None)]
    found = Q.visit_sessions(spark.createDataFrame(rows, "user_id STRING, site STRING, visit_time TIMESTAMP")).collect()
    assert sorted((r.views, r.sites, r.session_start is None) for r in found) == [(1, 1, False), (2, 2, True), (3, 2, False)]


def test_geometric_mean_does_not_depend_on_the_batches(spark, monkeypatch):
    monkeypatch.setattr(Q, "CHUNK_ROWS", 3)
    rows = [("a", 1e300)] * 10 + [("a", 1e-300)] * 10 + [("b", -2.0), ("b", 2.0), ("c", 0.0), ("c", -1.0), ("d", None)]
    found = {r.member_id: r.gm for r in Q.member_geometric_mean(spark, spark.createDataFrame(rows, "member_id STRING, price DOUBLE")).collect()}
    assert math.isclose(found["a"], 1.0, rel_tol=1e-9) and math.isnan(found["b"]) and found["c"] == 0 and found["d"] is None


def test_geometric_mean_aggregates_many_members_in_one_call(spark, monkeypatch):
    calls, log_parts = spark.sparkContext.accumulator(0), Q._log_parts

    def counted(members: pd.Series, values: pd.Series) -> list[dict]:
        calls.add(1)
        return log_parts(members, values)

    monkeypatch.setattr(Q, "_log_parts", counted)
    rows = [(None if i == 7 else f"m{i}", float(i + 1)) for i in range(500)] * 2
    found = {r.member_id: r.gm for r in Q.member_geometric_mean(spark, spark.createDataFrame(rows, "member_id STRING, price DOUBLE")).collect()}
    assert len(found) == 500 and all(math.isclose(found[m], price) for m, price in rows)
    assert calls.value <= 8


def test_words_are_counted_per_media_type_from_text_files(spark, tmp_path):
    rows = [("The  cat\tsat\nthe cat", "Movie"), ("cat", " movie"), ("x,", None), ("x,", " "), (None, "movie"), ("7", "007")]
    folder = str(tmp_path / "text")
    spark.createDataFrame(rows, "body STRING, media_type STRING").write.partitionBy("media_type").text(folder)
    found = {(r.media_type, r.word): r["count"] for r in Q.words_per_media_type(spark, folder).collect()}
    assert found == {("movie", "The"): 1, ("movie", "cat\tsat"): 1, ("movie", "the"): 1, ("movie", "cat"): 2, (None, "x,"): 2, ("007", "7"): 1}


def test_undated_staff_changes_are_written_apart(spark, tmp_path):
    day = datetime(2026, 1, 1, tzinfo=timezone.utc)
    ddl = "empid BIGINT, name STRING, dept STRING, age INT, salary DOUBLE, cr_date TIMESTAMP"
    base = spark.createDataFrame([(1, "a", "x", 30, 1.0, day)], ddl)
    delta = spark.createDataFrame([(1, "b", "x", 30, 1.0, day + timedelta(1)), (1, None, "x", 30, 1.0, day + timedelta(1)), (1, "c", "x", 30, 1.0, None), (1, "c", "x", 30, 1.0, None)], ddl)
    found = Q.staff_change_history(base, delta, str(tmp_path / "undated")).collect()
    assert sorted((r.name or "", r.valid_to is None, r.conflict) for r in found) == [("", True, True), ("a", False, False), ("b", True, True)]
    assert spark.read.parquet(str(tmp_path / "undated")).count() == 2
