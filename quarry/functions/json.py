"""JSON columns: parsing fields whose shape varies, encoding rows and arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_whole_json(text: Column | str) -> Column:
    """JSON text as a VARIANT; NULL when it is invalid or anything follows the value.

    The parser stops after the first value, so the text is parsed as the only
    element of a list, and must also be valid as the only field of an object:
    nothing but white space can follow a value in both.
    """
    text = _col(text)
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(field.isNotNull(), F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$[0]", "variant"))


def json_string_list(text: Column | str, field: str, missing_as_null: bool = False) -> Column:
    """A field that holds a string or an array of strings, always as ARRAY<STRING>.

    The text is parsed once as a VARIANT and the field's runtime type
    decides: a string gives ``[s]``, an array of strings (or an empty array)
    is returned as is, and anything else (JSON null, a missing field, another
    type, invalid JSON, NULL text) gives ``[NULL]``, or NULL itself with
    ``missing_as_null``.
    """
    value = F.try_variant_get(parse_whole_json(text), f"$.{field}", "variant")
    kind = F.schema_of_variant(value)
    texts = F.try_variant_get(value, "$", "array<string>")
    return (
        F.when(kind == "STRING", F.array(F.try_variant_get(value, "$", "string")))
        .when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>") & ~F.exists(texts, F.isnull), texts)
        .otherwise(F.lit(None).cast("array<string>") if missing_as_null else F.array(F.lit(None).cast("string")))
    )


def json_field_text(text: Column | str, field: str) -> Column:
    """Text of a top-level field (``get_json_object``), NULL when absent or invalid."""
    return F.when(parse_whole_json(text).isNotNull(), F.get_json_object(_col(text), f"$.{field}"))


def json_encode(c: Column | str) -> Column:
    """A struct, map or array as JSON text; NULL struct fields are left out."""
    return F.to_json(_col(c))


def row_json(*cols: str) -> Column:
    """The named columns of a row as one JSON object (NULL fields omitted)."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))
