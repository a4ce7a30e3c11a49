"""Token ids of documents in word-aligned binary files, in ascending id order.

A file holds the ids of consecutive documents in blocks of
:data:`BLOCK_IDS` ids, coded by :mod:`~quarry.llm.simple8b`, and ends with an
index: each block's byte offset, number of ids, words and escapes, and each
document's id and number of tokens.  A reader can open any block by itself.

Files lie in a folder that all executors share.  A folder's manifest lists the
files that belong to it, so what a lost or repeated task has left there is
never read.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from quarry.llm import simple8b
from quarry.llm.memory import give_back
from quarry.llm.shipping import ship_package
from quarry.llm.tokens import word_encoder

MAGIC = b"QTOKENS1"
BLOCK_IDS = 1 << 17
MANIFEST = "part INT, path STRING, n_documents LONG, n_ids LONG"


def write_blocks(out, documents: Iterable[tuple[int | None, np.ndarray]]) -> tuple[int, int]:
    """Write documents' ids to an open file; returns the number of documents and ids."""
    out.write(MAGIC)
    at, blocks, names, known, sizes, held, n_held = len(MAGIC), [], [], [], [], [], 0

    def flush(ids: np.ndarray) -> None:
        nonlocal at
        words, escapes = simple8b.encode(ids)
        data = words.astype("<u8").tobytes() + escapes.astype("<u8").tobytes()
        blocks.append((at, len(ids), len(words), len(escapes)))
        out.write(data)
        at += len(data)

    for name, ids in documents:
        names.append(name or 0)
        known.append(name is not None)
        sizes.append(len(ids))
        held.append(ids)
        n_held += len(ids)
        if n_held >= BLOCK_IDS:
            joined = np.concatenate(held)
            whole = len(joined) - len(joined) % BLOCK_IDS
            for k in range(0, whole, BLOCK_IDS):
                flush(joined[k : k + BLOCK_IDS])
            held, n_held = [joined[whole:]], len(joined) - whole
    if n_held:
        flush(np.concatenate(held))
    index = io.BytesIO()
    np.savez_compressed(index, blocks=np.array(blocks, np.int64).reshape(-1, 4), names=np.array(names, np.int64), known=np.array(known, bool), sizes=np.array(sizes, np.int64))
    out.write(index.getvalue())
    out.write(struct.pack("<q", len(index.getvalue())) + MAGIC)
    return len(sizes), int(sum(sizes))


def read_blocks(source) -> Iterator[tuple[int | None, np.ndarray]]:
    """Documents' ids from an open file, in the order in which they were written."""
    source.seek(0, 2)
    tail = source.tell() - 16
    source.seek(tail)
    (size,), magic = struct.unpack("<q", source.read(8)), source.read(8)
    if magic != MAGIC:
        raise ValueError("not a token file, or cut short")
    source.seek(tail - size)
    index = np.load(io.BytesIO(source.read(size)))
    source.seek(len(MAGIC))
    blocks, rest = iter(index["blocks"].tolist()), np.zeros(0, np.uint32)
    for name, known, size in zip(index["names"].tolist(), index["known"].tolist(), index["sizes"].tolist(), strict=True):
        found, n = [rest], len(rest)
        while n < size:
            at, n_ids, n_words, n_escapes = next(blocks)
            source.seek(at)
            data = np.frombuffer(source.read(8 * (n_words + n_escapes)), "<u8")
            found.append(simple8b.decode(data[:n_words], data[n_words:], n_ids).astype(np.uint32))
            n += n_ids
        joined = np.concatenate(found) if len(found) > 1 else rest
        yield (name if known else None), joined[:size]
        rest = joined[size:]


def _open(path: str, write: bool):
    from pyarrow.fs import FileSystem

    store, inner = FileSystem.from_uri(path)
    return store.open_output_stream(inner) if write else store.open_input_file(inner)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and write the ids below ``folder``; returns the manifest.

    Documents are written in ascending order of their id (nulls first; equal
    ids in an order of their text), over as many files as the shuffle has
    partitions.  ``end_id`` follows each document; a null text is empty.
    Other columns are ignored.  The manifest has one row per file: its place
    in the order, path, documents and ids.
    """
    spark = docs.sparkSession
    ship_package(spark)
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer, end_id), TaskContext.get().partitionId()

        def documents() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                yield from encoder.encode_batch(batch)

        found = documents()
        first = next(found, None)
        if first is None:
            return
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex[:12]}.tokens"
        with _open(path, write=True) as out:
            n_documents, n_ids = write_blocks(out, (x for some in ([first], found) for x in some))
        yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_documents": n_documents, "n_ids": n_ids}], pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_documents", pa.int64()), ("n_ids", pa.int64())]))
        give_back()

    spark.createDataFrame([], "x INT").write.parquet(folder)  # makes the folder, whatever store it is in
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder that :func:`write_token_files` has written."""
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def map_token_files(manifest: DataFrame, columns: Callable[[np.ndarray], dict], fields: str) -> DataFrame:
    """Read files back: (doc_id, start, n_tokens) and what ``columns`` makes of each document's ids.

    ``start`` counts the ids of all documents before it, over all files.
    """
    ship_package(manifest.sparkSession)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    schema = f"doc_id LONG, start LONG, n_tokens LONG, {fields}"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                rows, held = [], 0
                with _open(path, write=False) as source:
                    for name, ids in read_blocks(source):
                        rows.append({"doc_id": name, "start": start, "n_tokens": len(ids)} | columns(ids))
                        start += len(ids)
                        held += len(ids)
                        if held > 1 << 20 or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    return files.repartition(max(1, manifest.count())).mapInArrow(read, schema)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document's ids: (doc_id, start, n_tokens, ids)."""
    return map_token_files(manifest, lambda ids: {"ids": ids.astype(np.int32)}, "ids ARRAY<INT>")


def checksum_token_files(manifest: DataFrame) -> DataFrame:
    """CRC-32 of every document's ids as little-endian 32-bit integers: (doc_id, start, n_tokens, ids_crc32)."""
    return map_token_files(manifest, lambda ids: {"ids_crc32": zlib.crc32(ids.astype("<u4").tobytes())}, "ids_crc32 LONG")
