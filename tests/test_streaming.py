"""Streaming jobs: windowed counts with lateness, and document indexing across a restart."""

from __future__ import annotations

import datetime as dt
import shutil

from pyspark.sql import functions as F

from quarry.plans.media import routed_documents
from quarry.sources.documents import FileDocumentStore, latest_documents
from quarry.streaming import words
from quarry.streaming.documents import read_media_stream, stream_documents

T0 = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def record(offset, minutes, value):
    # Made-up topic records: (key, value, topic, partition, offset, timestamp, timestampType).
    return (None, value, "wordfeed.a", 0, offset, T0 + dt.timedelta(minutes=minutes), 0)


def write_batch(spark, rows, path):
    spark.createDataFrame(rows, words.WORD_STREAM_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_windowed_counts_respect_lateness(spark, tmp_path):
    inbox, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = [record(0, 0, b"amber"), record(1, 1, b" amber\n"), record(2, 31, b"Amber"), record(3, 32, b""),
             record(4, 33, None), record(5, 34, b"\xff\xfe")]
    write_batch(spark, first, inbox)
    words.run_word_counts(words.read_record_files(spark, inbox), out, ckpt)
    # Second arrival: one record 31 minutes behind the newest event (late), one on time.
    second = [record(6, 2, b"amber"), record(7, 35, b"amber")]
    write_batch(spark, second, inbox)
    words.run_word_counts(words.read_record_files(spark, inbox), out, ckpt)
    got = {(r.window_start.replace(tzinfo=None), r.word): r["count"] for r in words.current_counts(spark, out).collect()}
    w = lambda m: (T0 + dt.timedelta(minutes=m)).replace(tzinfo=None)
    assert got[(w(-5), "amber")] == 2 and got[(w(0), "amber")] == 2
    assert got[(w(30), "amber")] == 1 and got[(w(35), "amber")] == 1
    assert got[(w(25), "Amber")] == 1 and got[(w(30), "Amber")] == 1
    assert not any(word == "" for _, word in got)


def test_a_partition_ahead_makes_no_other_record_late(spark, tmp_path):
    inbox = str(tmp_path / "in")
    for offset, (partition, minute) in enumerate([(1, 60), (0, 0), (1, 61), (0, 1)]):
        row = (None, b"amber", "wordfeed.a", partition, offset, T0 + dt.timedelta(minutes=minute), 0)
        write_batch(spark, [row], inbox)
    records = words.read_record_files(spark, inbox, files_per_batch=1)
    words.run_word_counts(records, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    # Every record lies in two windows.
    assert words.current_counts(spark, str(tmp_path / "out")).agg(F.sum("count")).first()[0] == 8


def test_word_counts_read_the_source_once(spark, tmp_path):
    from quarry.streaming.lateness import drop_late_records

    inbox = str(tmp_path / "in")
    write_batch(spark, [record(0, 0, b"amber")], inbox)
    kept = drop_late_records(words.read_record_files(spark, inbox), ["topic", "partition"], "timestamp")
    assert kept.columns == words.read_record_files(spark, inbox).columns
    assert kept._jdf.queryExecution().analyzed().toString().count("StreamingRelation") == 1


def test_windowed_count_of_a_stream_with_one_watermark(spark, tmp_path):
    inbox = str(tmp_path / "in")
    for offset, minute in enumerate([0, 1, 60, 61, 2, 120]):
        write_batch(spark, [record(offset, minute, b"amber")], inbox)
    stream = words.decode_words(words.read_record_files(spark, inbox, files_per_batch=1)).withWatermark("timestamp", "10 minutes")
    counts = words.windowed_word_count(stream, slide="10 minutes")
    query = counts.writeStream.outputMode("append").format("memory").queryName("closed_windows").trigger(availableNow=True)
    query.option("checkpointLocation", str(tmp_path / "ckpt")).start().awaitTermination()
    found = {r.window_start.replace(tzinfo=None): r["count"] for r in spark.table("closed_windows").collect()}
    assert found == {(T0 + dt.timedelta(minutes=m)).replace(tzinfo=None): n for m, n in ((0, 2), (60, 2))}


def test_document_stream_restart_equals_batch(spark, small_root, tmp_path):
    media = spark.read.parquet(f"{small_root}/media_docs.parquet")
    staged = tmp_path / "staged"
    media.repartition(4).write.parquet(str(staged))
    parts = sorted(p for p in staged.iterdir() if p.suffix == ".parquet")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    store = FileDocumentStore(spark, str(tmp_path / "index"))
    ckpt = str(tmp_path / "ckpt")
    for arrival in (parts[:2], parts[2:]):
        for p in arrival:
            shutil.copy(p, inbox / p.name)
        stream_documents(read_media_stream(spark, str(inbox), media.schema), store, ckpt).awaitTermination()
    # A replay of the same batches (a restart without progress) adds nothing.
    stream_documents(read_media_stream(spark, str(inbox), media.schema), store, ckpt).awaitTermination()
    docs, rejects = routed_documents(media)
    want = latest_documents(docs)
    assert spark.read.schema(media.schema).parquet(f"{store.root}-rejected").count() == rejects.count()
    got = store.read()
    assert got.count() == want.count()
    assert got.select("index", "doc_id", "version").exceptAll(want.select("index", "doc_id", "version")).count() == 0


def test_rejected_documents_have_no_media_type(spark, odd_root):
    media = spark.read.parquet(f"{odd_root}/media_docs.parquet")
    docs, rejects = routed_documents(media)
    assert docs.count() + rejects.count() == media.count()
    assert rejects.where(F.col("media_type").isNotNull() & (F.trim("media_type") != "")).count() == 0


# Bounds of every windowed count: all records, and records that are not late
# (more than 10 minutes behind the newest earlier offset of their partition).
WORD_COUNT_BOUNDS_SQL = r"""
WITH r AS (
  SELECT try(decode(value)) AS txt, "timestamp" AS ts,
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM word_stream WHERE value IS NOT NULL),
w AS (SELECT regexp_replace(txt, '^\s+|\s+$', '', 'g') AS word, ts,
             coalesce(ts < prev_max - INTERVAL 10 MINUTE, false) AS late FROM r WHERE txt IS NOT NULL),
b AS (SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS s1, word, late FROM w WHERE word <> '')
SELECT s AS window_start, word, count(*) AS all_count, count(*) FILTER (WHERE NOT late) AS on_time
FROM (SELECT s1 AS s, word, late FROM b UNION ALL SELECT s1 - INTERVAL 5 MINUTE, word, late FROM b)
GROUP BY 1, 2
"""


def test_stream_counts_lie_between_bounds(spark, odd_root):
    from compare import duckdb_rows

    got = {(r.window_start.replace(tzinfo=None), r.word): r["count"] for r in words.windowed_word_count_stream_job(spark, odd_root).collect()}
    _, rows = duckdb_rows(odd_root, WORD_COUNT_BOUNDS_SQL)
    bounds = {(s.astimezone(dt.timezone.utc).replace(tzinfo=None), w): (lo, hi) for s, w, hi, lo in rows}
    assert set(got) <= set(bounds)
    for key, (lo, hi) in bounds.items():
        if lo > 0:
            assert key in got
        if key in got:
            assert lo <= got[key] <= hi


def test_traffic_report_is_the_same_however_views_arrive(spark, odd_root, tmp_path):
    from quarry.streaming import traffic

    visits = spark.read.parquet(f"{odd_root}/site_visits.parquet")
    want = sorted(map(repr, traffic.hourly_traffic(visits).collect()))
    inbox, store, ckpt = (str(tmp_path / name) for name in ("in", "store", "ckpt"))
    # Dealt at random, every arrival has views of all days; the last repeats earlier ones.
    parts = visits.randomSplit([1.0, 1.0], seed=3)
    for arrival in (parts[0], parts[1], visits.limit(200)):
        arrival.coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(visits.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
        traffic.run_site_traffic(stream, store, ckpt)
    assert sorted(map(repr, traffic.current_traffic(spark, store).collect())) == want
    # A batch that is played again changes nothing.
    traffic.update_traffic(visits.limit(200), 2, store)
    assert sorted(map(repr, traffic.current_traffic(spark, store).collect())) == want
