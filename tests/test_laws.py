"""Jobs whose result is not fixed by SQL, checked by the laws they must obey."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from quarry.plans import logins, media, orders, reviews


def test_row_ids_unique_and_rows_unchanged(spark, odd_root):
    raw = spark.read.parquet(f"{odd_root}/login_log.parquet")
    out = logins.assign_row_ids_job(spark, odd_root)
    assert out.columns == ["row_id", "logtime", "account_id", "ip"]
    assert out.select("row_id").distinct().count() == raw.count()
    assert out.where(F.col("row_id") < 0).count() == 0
    assert out.drop("row_id").exceptAll(raw).count() == 0 and raw.exceptAll(out.drop("row_id")).count() == 0


def test_partition_profile_adds_up_and_is_balanced(spark, odd_root):
    prof = logins.login_partition_profile_job(spark, odd_root).collect()
    sizes = [r.rows for r in prof]
    assert sum(sizes) == spark.read.parquet(f"{odd_root}/login_log.parquet").count()
    assert max(sizes) - min(sizes) <= 1


def test_salted_keys_are_distinct_and_only_for_blanks(spark, odd_root):
    raw = spark.read.parquet(f"{odd_root}/shop_orders.parquet")
    out = orders.salt_blank_order_ids_job(spark, odd_root)
    assert out.count() == raw.count()
    blanks = raw.where(F.col("order_id").isNull() | (F.col("order_id") == "")).count()
    salted = out.join(raw.select("order_id").distinct(), "order_id", "left_anti")
    assert salted.count() == blanks
    assert salted.select("order_id").distinct().count() == blanks
    assert salted.where(~F.col("order_id").startswith("nomid")).count() == 0
    kept = raw.where(F.col("order_id").isNotNull() & (F.col("order_id") != ""))
    assert out.exceptAll(salted).exceptAll(kept).count() == 0


def test_random_scores_in_range_and_repeatable(spark, odd_root):
    a = orders.attach_random_score_job(spark, odd_root)
    b = orders.attach_random_score_job(spark, odd_root)
    lo, hi = a.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= lo and hi < 20.0
    assert sorted(r.score for r in a.collect()) == sorted(r.score for r in b.collect())


def test_approximate_counts_within_tolerance(spark, odd_root):
    exact = {(r.pt, r.province): r.cnt_login for r in logins.daily_unique_accounts_job(spark, odd_root).collect()}
    approx = {(r.pt, r.province): r.cnt_login for r in logins.approx_daily_unique_accounts_job(spark, odd_root).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert approx[k] >= 1
        assert abs(approx[k] - n) <= max(0.05 * n, 2) or abs(approx[k] - (n - 1)) <= max(0.05 * n, 2)


def test_quarantine_and_clean_add_up(spark, odd_root, tmp_path):
    raw = spark.read.parquet(f"{odd_root}/login_log.parquet")
    clean, rejected = logins.quarantine_logins(raw, str(tmp_path / "q"))
    assert clean.count() + rejected.count() == raw.count()
    assert clean.count() == logins.valid_logins(raw).count()
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {"bad_logtime", "bad_ip"}


def test_flattened_tags_are_the_multiset_of_all_tags(spark, odd_root):
    raw = spark.read.parquet(f"{odd_root}/media_docs.parquet").collect()
    want = {}
    for r in raw:
        want.setdefault(r.media_type, []).extend(r.tags or [])
    got = {r.media_type: sorted(r.tags) for r in media.flatten_tag_lists_job(spark, odd_root).collect()}
    assert got == {k: sorted(v) for k, v in want.items()}


def test_indexed_documents_are_latest_versions_as_json(spark, odd_root):
    state = media.index_media_documents_job(spark, odd_root).collect()
    raw = spark.read.parquet(f"{odd_root}/media_docs.parquet").collect()
    best = {}
    for r in raw:
        if r.media_type is None or not r.media_type.strip(" "):
            continue
        key = ("media-" + r.media_type.strip(" ").lower(), r.doc_id)
        v = -1 if r.version is None else r.version
        if key not in best or v > best[key]:
            best[key] = v
    assert {(r["index"], r.doc_id) for r in state} == set(best)
    for r in state:
        assert (-1 if r.version is None else r.version) == best[(r["index"], r.doc_id)]
        doc = json.loads(r.doc)
        assert set(doc) <= {"media_type", "title", "year", "tags", "genre_json", "attrs", "body"}
        assert "title" in doc and "body" in doc


def test_read_documents_filters_on_year(spark, odd_root):
    docs = media.read_media_documents_job(spark, odd_root).collect()
    assert docs and all(json.loads(r.doc).get("year", 0) >= 2000 for r in docs)


def test_review_tokens_follow_whitespace_rule(spark, odd_root):
    import re

    got = {r.review_id: r.tokens for r in reviews.review_tokens_job(spark, odd_root).collect()}
    for r in spark.read.parquet(f"{odd_root}/review_texts.parquet").collect():
        if r.text is None:
            assert got[r.review_id] is None
            continue
        parts = re.split(r"[ \t\n\x0b\f\r]", r.text.lower())
        while r.text and parts and parts[-1] == "":
            parts.pop()
        assert got[r.review_id] == parts


def test_member_scores_come_from_matching_sets(spark, small_root):
    scores = orders.read_member_scores_job(spark, small_root)
    members = spark.read.parquet(f"{small_root}/shop_orders.parquet").select("member_id").distinct().count()
    assert scores.columns == ["member", "score"]
    assert scores.count() >= members


def test_salted_keys_never_collide_with_kept_keys(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    keys = st.one_of(st.none(), st.just(""), st.sampled_from(["o1", "nomid", "nomid0", "nomid" + "0" * 20, "nomid" + "0" * 25 + "1"]))

    @settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(keys, max_size=20))
    def check(ids):
        df = spark.createDataFrame([(i, k) for i, k in enumerate(ids)], "rid INT, order_id STRING").repartition(2)
        out = {r.rid: r.order_id for r in orders.salt_blank_keys(df, "order_id").collect()}
        kept = {k for k in ids if k}
        salted = [out[i] for i, k in enumerate(ids) if not k]
        assert len(set(salted)) == len(salted)
        assert not (set(salted) & kept)
        assert all(out[i] == k for i, k in enumerate(ids) if k)

    check()
