"""Event-time word counts over a message topic (Kafka-shaped records).

The stream's records carry the broker's columns (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``).  Values are decoded to
words before grouping.  Records are in order within a topic partition only, so
each partition's newest event time decides which of its records are late; it
is kept in the stream's state.

What is on time is counted per sliding window as it arrives: each micro-batch
writes its own counts as the folder ``batch=<id>`` (replacing that folder, so
a replayed batch is idempotent), and a window's count is the sum over its
batches.  So no window's counts stay in memory, however long records may be
late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path, session_settings
from quarry.sources.files import path_exists
from quarry.sources.tables import table_path
from quarry.streaming.lateness import drop_late_records

WORD_STREAM_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
)
COUNT_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, count BIGINT, batch BIGINT"


def decode_words(records: DataFrame) -> DataFrame:
    """(timestamp, word): ``value`` as UTF-8 text trimmed of white space.

    Records whose value is NULL, not valid UTF-8, or empty after trimming are
    dropped.  Case is kept.
    """
    text = F.col("value").cast("string")
    word = F.regexp_replace(text, r"^\s+|\s+$", "")
    return records.select("timestamp", word.alias("word")).where(
        F.col("value").isNotNull() & F.is_valid_utf8(text) & (F.col("word") != "")
    )


def windowed_word_count(words: DataFrame, size: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Counts per (sliding window, word) of (timestamp, word) rows.

    On a stream, give the words a watermark first: it bounds the windows that
    Spark keeps open.
    """
    counts = words.groupBy(F.window("timestamp", size, slide).alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")


def run_word_counts(
    records: DataFrame,
    output: str,
    checkpoint: str,
    size: str = "10 minutes",
    slide: str = "5 minutes",
    lateness: str = "10 minutes",
    state_partitions: int | None = None,
) -> None:
    """Count a streaming DataFrame's words into ``output`` until its input is consumed.

    Progress and state live in ``checkpoint``; a restart with the same
    checkpoint resumes after the last committed batch.  ``state_partitions``
    (by default the session's number of shuffle partitions) is how many tasks
    share the topic partitions; it is fixed by the first start.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = windowed_word_count(decode_words(batch), size, slide).withColumn("batch", F.lit(int(batch_id)))
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(output)

    on_time = drop_late_records(records.select("topic", "partition", "timestamp", "value"), ["topic", "partition"], "timestamp", lateness)
    settings = {"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else {}
    with session_settings(records.sparkSession, settings):
        query = on_time.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()


def current_counts(spark: SparkSession, output: str) -> DataFrame:
    """The count of every (window, word) over all batches written so far."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], COUNT_SCHEMA).drop("batch")
    written = spark.read.schema(COUNT_SCHEMA).parquet(output)
    return written.groupBy("window_start", "window_end", "word").agg(F.sum("count").alias("count"))


def read_record_files(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Topic records arriving as Parquet files, read as a stream of micro-batches."""
    reader = spark.readStream.schema(WORD_STREAM_SCHEMA)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(path)


def read_kafka_records(
    spark: SparkSession,
    servers: str,
    topic_pattern: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Topic records from Kafka, subscribed by pattern (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribePattern", topic_pattern)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def windowed_word_count_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic records of a data set folder through the windowed count."""
    work = scratch_path(spark, "word-counts")
    # A glob keeps the single table file readable by the directory-based file source.
    records = read_record_files(spark, table_path(root, "word_stream")[:-1] + "[t]")
    run_word_counts(records, f"{work}/out", f"{work}/checkpoint")
    return current_counts(spark, f"{work}/out")
