"""From raw documents to packed training windows, in five stages.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; its
result is written as Parquet and read again before the next one starts, so a
run can be inspected or resumed between stages.  All stages but the last
return the columns that they were given and ``corpus_row``, a key for every
row: ids may repeat or be null, and each row is judged for itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.host_rules import apply_host_rules
from quarry.llm.language import identify_languages, learn_dictionaries
from quarry.llm.near_duplicates import find_near_duplicates
from quarry.llm.packing import pack_documents
from quarry.llm.queries import END_OF_TEXT, word_tokenizer
from quarry.llm.repeated_spans import remove_repeated_spans
from quarry.session import scratch_path
from quarry.sources.tables import read_table


ROW = "corpus_row"


def _with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a key for every row, written first so that all uses see the same keys."""
    if ROW in docs.columns:
        return docs
    folder = scratch_path(spark, "corpus-rows")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents but for those whose row keys are in ``rows``."""
    return docs.join(rows.select(ROW), ROW, "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language stays undecided."""
    docs = _with_row_keys(spark, docs)
    return _without(docs, identify_languages(docs, learn_dictionaries(docs), min_margin=0.002, id_col=ROW).filter("NOT accepted"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject, judged with their hosts."""
    docs = _with_row_keys(spark, docs)
    return _without(docs, apply_host_rules(docs, id_col=ROW).filter("NOT kept"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, null ids last."""
    docs = _with_row_keys(spark, docs)
    named = docs.select(F.col(ROW).alias("row"), "doc_id")
    grouped = find_near_duplicates(docs, id_col=ROW).join(named, F.col(ROW) == F.col("row"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = grouped.groupBy("component_id").agg(F.min(order).alias("first")).select("first.row")
    return _without(docs, docs.select(ROW).join(first, F.col(ROW) == F.col("row"), "left_anti"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take passages that repeat out of the texts; documents left without words go."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    cut = remove_repeated_spans(docs, keep=others).filter("n_removed < n_words")
    if "n_chars" in others:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents in windows of 4096 tokens, one row per piece."""
    return pack_documents(docs, word_tokenizer(), END_OF_TEXT, 4096)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written below the shared checkpoint folder."""
    docs, folder = read_table(spark, root, "documents"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
