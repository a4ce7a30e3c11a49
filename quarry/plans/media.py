"""Media documents: nested columns, JSON fields and a routed document index.

``media_docs`` rows carry arrays (``tags``), arrays of key/value structs
(``attrs``) and JSON text (``genre_json``) whose shape varies per document.
All reshaping uses higher-order functions on the row itself, so no step
shuffles except the per-document version pick of the index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.json import json_field_text, json_string_list
from quarry.session import scratch_path
from quarry.sources.documents import FileDocumentStore
from quarry.sources.tables import read_table

DOC_FIELDS = ["media_type", "title", "year", "tags", "genre_json", "attrs", "body"]


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "media_docs")


def media_genres_normalized(docs: DataFrame) -> DataFrame:
    """The JSON genre field as a list whether it holds a string or an array; lang as text."""
    return docs.select(
        "doc_id", "version", json_string_list("genre_json", "genre").alias("genres"),
        json_field_text("genre_json", "lang").alias("lang"),
    )


MEDIA_GENRES_NORMALIZED_SQL = r"""
SELECT doc_id, version,
  CASE WHEN json_valid(genre_json) AND json_type(genre_json) = 'OBJECT' THEN
    CASE json_type(genre_json, '$.genre')
      WHEN 'VARCHAR' THEN [json_extract_string(genre_json, '$.genre')]
      WHEN 'ARRAY' THEN CASE WHEN coalesce(list_bool_and(list_transform(json_extract(genre_json, '$.genre[*]'),
                                                                      lambda x: json_type(x) = 'VARCHAR')), true)
                             THEN json_extract_string(genre_json, '$.genre[*]') ELSE [NULL]::VARCHAR[] END
      ELSE [NULL]::VARCHAR[] END
  ELSE [NULL]::VARCHAR[] END AS genres,
  CASE WHEN json_valid(genre_json) THEN json_extract_string(genre_json, '$.lang') END AS lang
FROM media_docs
"""


def flatten_tag_lists(docs: DataFrame) -> DataFrame:
    """Per media type, all tags of its documents in one list (NULL lists skipped)."""
    return docs.groupBy("media_type").agg(F.flatten(F.collect_list("tags")).alias("tags"))


FLATTEN_TAG_LISTS_SQL = """
SELECT media_type, coalesce(flatten(list(tags) FILTER (WHERE tags IS NOT NULL)), []::VARCHAR[]) AS tags
FROM media_docs GROUP BY media_type
"""


def tag_membership(docs: DataFrame) -> DataFrame:
    """For each tag (in order, repeats kept), 1 if it equals some attribute value, else 0."""
    def mark(tag):
        hit = F.exists(F.col("attrs"), lambda a: a["value"] == tag)
        return F.struct(tag.alias("tag"), F.coalesce(hit, F.lit(False)).cast("int").alias("hit"))

    return docs.select("doc_id", "version", F.transform("tags", mark).alias("marks"))


TAG_MEMBERSHIP_SQL = """
SELECT doc_id, version,
       list_transform(tags, lambda t: {'tag': t, 'hit': CASE WHEN list_contains(list_transform(attrs, lambda a: a.value), t) THEN 1 ELSE 0 END}) AS marks
FROM media_docs
"""


def explode_tags(docs: DataFrame) -> DataFrame:
    """One row per tag element with its 0-based position."""
    return docs.select("doc_id", "version", F.posexplode("tags").alias("pos", "tag"))


EXPLODE_TAGS_SQL = """
SELECT doc_id, version, CAST(pos - 1 AS INTEGER) AS pos, tag
FROM (SELECT doc_id, version, unnest(tags) AS tag, unnest(generate_series(1, len(tags))) AS pos FROM media_docs)
"""


def attribute_map(attrs: str = "attrs"):
    """Key/value structs as a map in which a repeated key takes its last value.

    Entries whose key appears again later in the list are dropped before the
    map is built, so no session-wide duplicate-key policy is needed; NULL keys
    are left out.
    """
    a = F.col(attrs)
    kept = F.filter(
        a,
        lambda e, i: e["key"].isNotNull()
        & ~F.exists(F.slice(a, i + 2, F.greatest(F.size(a), F.lit(1))), lambda later: later["key"] == e["key"]),
    )
    return F.map_from_entries(kept)


def doc_attribute_lookup(docs: DataFrame, keys=("studio", "lang")) -> DataFrame:
    """Each document's attributes as a map, looked up by key, plus the key count."""
    m = attribute_map("attrs")
    return docs.select(
        "doc_id", "version", *[F.try_element_at(m, F.lit(k)).alias(k) for k in keys],
        F.size(F.map_keys(m)).alias("n_keys"),
    )


DOC_ATTRIBUTE_LOOKUP_SQL = """
SELECT doc_id, version,
       (list_filter(attrs, lambda a: a.key = 'studio'))[-1].value AS studio,
       (list_filter(attrs, lambda a: a.key = 'lang'))[-1].value AS lang,
       CAST(len(list_distinct(list_filter(list_transform(attrs, lambda a: a.key), lambda k: k IS NOT NULL))) AS INTEGER) AS n_keys
FROM media_docs
"""


def routed_documents(docs: DataFrame, prefix: str = "media-") -> tuple[DataFrame, DataFrame]:
    """(documents, rejects): documents routed to ``prefix + media type``.

    ``doc`` is the row's fields as a JSON object (NULL fields left out).  Rows
    whose media type is NULL or blank cannot be routed and are rejected.
    """
    kind = F.lower(F.trim("media_type"))
    routable = F.col("media_type").isNotNull() & (kind != "")
    docs_out = docs.where(routable).select(
        F.concat(F.lit(prefix), kind).alias("index"), "doc_id", "version",
        F.to_json(F.struct(*[F.col(c) for c in DOC_FIELDS])).alias("doc"),
    )
    rejects = docs.where(~F.coalesce(routable, F.lit(False)))
    return docs_out, rejects


def index_media_documents(docs: DataFrame, store: FileDocumentStore, batch: int = 0) -> tuple[DataFrame, DataFrame]:
    """Bulk-index media rows into ``store``; returns (index state, this batch's rejected rows).

    Rejected rows are written next to the store, in a folder per batch that a
    repeated batch replaces.
    """
    routed, rejects = routed_documents(docs)
    store.write(routed, batch)
    folder = f"{store.root}-rejected/batch={int(batch)}"
    rejects.write.mode("overwrite").parquet(folder)
    return store.read(), docs.sparkSession.read.schema(docs.schema).parquet(folder)


def year_at_least(year: int):
    """Document query: the ``year`` field exists and is at least ``year``."""
    y = F.get_json_object("doc", "$.year").try_cast("bigint")
    return y.isNotNull() & (y >= year)


def media_genres_normalized_job(spark: SparkSession, root: str) -> DataFrame:
    """The JSON genre field as a list whether it holds a string or an array; lang as text.

    Reads the tables of the data set folder ``root``; see :func:`media_genres_normalized`.
    """
    return media_genres_normalized(_docs(spark, root))


def flatten_tag_lists_job(spark: SparkSession, root: str) -> DataFrame:
    """Per media type, all tags of its documents in one list (NULL lists skipped).

    Reads the tables of the data set folder ``root``; see :func:`flatten_tag_lists`.
    """
    return flatten_tag_lists(_docs(spark, root))


def tag_membership_job(spark: SparkSession, root: str) -> DataFrame:
    """For each tag (in order, repeats kept), 1 if it equals some attribute value, else 0.

    Reads the tables of the data set folder ``root``; see :func:`tag_membership`.
    """
    return tag_membership(_docs(spark, root))


def explode_tags_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per tag element with its 0-based position.

    Reads the tables of the data set folder ``root``; see :func:`explode_tags`.
    """
    return explode_tags(_docs(spark, root))


def doc_attribute_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """Each document's attributes as a map, looked up by key, plus the key count.

    Reads the tables of the data set folder ``root``; see :func:`doc_attribute_lookup`.
    """
    return doc_attribute_lookup(_docs(spark, root))


def index_media_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-index media rows into ``store``; returns (index state, rejected rows).

    Reads the tables of the data set folder ``root``; see :func:`index_media_documents`.
    """
    store = FileDocumentStore(spark, scratch_path(spark, "media-index"))
    state, _ = index_media_documents(_docs(spark, root), store)
    return state


def read_media_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-index media rows into ``store``; returns (index state, rejected rows).

    Reads the tables of the data set folder ``root``; see :func:`index_media_documents`.
    """
    store = FileDocumentStore(spark, scratch_path(spark, "media-index"))
    index_media_documents(_docs(spark, root), store)
    return store.read(year_at_least(2000)).select("index", "doc_id", "doc")
