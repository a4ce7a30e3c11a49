"""Document indexes: JSON documents keyed by (index, id) with a version.

Two stores share one interface:

* ``FileDocumentStore`` keeps an index as Parquet under ``<root>/index=<name>/``
  with columns (doc_id, version, doc, batch).  Each bulk write adds one
  ``batch=<n>`` folder per index, written with overwrite semantics for that
  batch, so replaying a batch after a failure replaces it instead of
  duplicating it.  The current state of an index is the greatest version
  per document over all batches.
* ``write_to_search_cluster`` / ``read_from_search_cluster`` use the
  Elasticsearch Spark connector (``es.mapping.id``, ``es.mapping.version``,
  ``es.resource`` with an ``{index}`` pattern, ``es.query``).  They need the
  connector on the class path and a cluster; they are thin and not exercised
  by the tests here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.aggregates import latest_row
from quarry.sources.files import path_exists

DOCUMENT_SCHEMA = "index STRING, doc_id STRING, version BIGINT, doc STRING"


def latest_documents(docs: DataFrame) -> DataFrame:
    """One document per (index, doc_id): greatest version, a NULL version losing.

    Ties are broken by the document text, so the choice is repeatable.
    """
    order = [F.col("version").isNotNull(), F.col("version")]
    return latest_row(docs.select("index", "doc_id", "version", "doc"), ["index", "doc_id"], order).select(
        "index", "doc_id", "version", "doc"
    )


class FileDocumentStore:
    """A document index kept as Parquet files below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, docs: DataFrame, batch: int) -> None:
        """Bulk-write documents (index, doc_id, version, doc) as batch ``batch``.

        Only this batch's folders are replaced (dynamic partition overwrite),
        which makes a replayed batch idempotent.
        """
        best = latest_documents(docs).withColumn("batch", F.lit(int(batch)))
        (
            best.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("index", "batch")
            .parquet(self.root)
        )

    def read(self, query: Column | None = None) -> DataFrame:
        """Current documents of every index, filtered by ``query`` over the doc.

        Without any write yet, the result is empty.
        """
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], DOCUMENT_SCHEMA)
        stored = self.spark.read.schema("doc_id STRING, version BIGINT, doc STRING, index STRING, batch INT").parquet(self.root)
        current = latest_documents(stored)
        return current.where(query) if query is not None else current


def write_to_search_cluster(docs: DataFrame, fields: str, options: dict[str, str]) -> None:
    """Index documents through the Elasticsearch connector, one index per row's ``index``.

    ``fields`` names the documents' fields and types, as DDL text; they are
    read from the JSON text in ``doc`` and sent as the document.  Its id and
    version come from ``doc_id`` and ``version`` and aren't part of it.
    ``options`` holds connection settings (``es.nodes``, credentials).
    """
    own = {"quarry_index": "index", "quarry_id": "doc_id", "quarry_version": "version"}
    body = docs.select(*[F.col(c).alias(name) for name, c in own.items()], F.from_json("doc", fields).alias("body"))
    (
        body.select(*own, "body.*")
        .write.format("org.elasticsearch.spark.sql")
        .options(**options)
        .option("es.resource", "{quarry_index}")
        .option("es.mapping.id", "quarry_id")
        .option("es.mapping.version", "quarry_version")
        .option("es.mapping.exclude", ",".join(own))
        .mode("append")
        .save()
    )


def read_from_search_cluster(spark: SparkSession, index: str, query: str, options: dict[str, str]) -> DataFrame:
    """Documents of ``index`` matching an Elasticsearch ``query``, evaluated by the cluster."""
    return spark.read.format("org.elasticsearch.spark.sql").options(**options).option("es.query", query).load(index)
