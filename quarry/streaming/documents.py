"""Streaming document indexing: micro-batches of media rows into a document index.

Each micro-batch is routed and deduplicated as the batch job does and written
to the index keyed by (index, doc_id, batch id).  ``foreachBatch`` delivers a
batch at least once; because a batch's output replaces that batch's folder, a
replay after a failure or restart leaves no duplicate.  The index's current
state takes the greatest version per document over all batches, which is
the state the batch job builds from the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.media import index_media_documents
from quarry.sources.documents import FileDocumentStore


def stream_documents(source: DataFrame, store: FileDocumentStore, checkpoint: str):
    """Start indexing a streaming DataFrame of media rows; returns the running query."""

    def index_batch(batch: DataFrame, batch_id: int) -> None:
        index_media_documents(batch, store, batch_id)

    return (
        source.writeStream.foreachBatch(index_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_media_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Media rows arriving as Parquet files; ``files_per_batch`` may limit a micro-batch."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(path)
