"""Column expressions that parse raw text fields.

All of them are built from Spark SQL functions, so they run inside whole-stage
code generation and return NULL instead of failing on malformed input (ANSI
mode stays on).  Each is written once as SQL text over a column name and
turned into a Column with a single ``expr`` call, which keeps plan
construction cheap for these large expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.dates import utc_day

# Text layouts of timestamps and dates in the raw exports.
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

_DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DOTTED_SHAPE = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"
_INTEGER_SHAPE = r"^[0-9]{1,10}$"
_DIGITS_SHAPE = r"^[0-9]+$"

OCTET_BREAK = r"\."

MAX_IPV4 = 4294967295


def _name(c: str) -> str:
    if not isinstance(c, str):
        raise TypeError("pass the column name")
    return "`" + c.replace("`", "``") + "`"


def _lit(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strict_timestamp(c: str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` naming a real instant in UTC, else NULL, whatever the session's zone.

    The shape check rejects other layouts that the lenient parser would accept
    (``2026/03/01``, single-digit fields, trailing text).  Once the shape is
    fixed, the cast's own parser (faster than a pattern formatter) rejects
    impossible values such as February 30 or hour 24.
    """
    n = _name(c)
    return F.expr(f"CASE WHEN {n} RLIKE {_lit(_DATETIME_SHAPE)} THEN try_cast({n} || 'Z' AS TIMESTAMP) END")


def is_strict_timestamp(c: str) -> Column:
    """Whether the text is a strict ``yyyy-MM-dd HH:mm:ss`` instant."""
    return strict_timestamp(c).isNotNull()


def day_or_datetime(c: str) -> Column:
    """UTC timestamp of text in ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd``, else NULL."""
    n = _name(c)
    return F.expr(
        f"CASE WHEN {n} RLIKE {_lit(_DATETIME_SHAPE)} THEN try_cast({n} || 'Z' AS TIMESTAMP) "
        f"WHEN {n} RLIKE {_lit(_DATE_SHAPE)} THEN try_cast({n} || ' 00:00:00Z' AS TIMESTAMP) END"
    )


def day_of(c: str) -> Column:
    """Calendar date of text in either accepted layout, else NULL."""
    return utc_day(day_or_datetime(c))


def digits_to_long(c: str) -> Column:
    """Trimmed decimal digits as BIGINT; anything else (or an overflow) is NULL."""
    t = f"trim({_name(c)})"
    return F.expr(f"CASE WHEN {t} RLIKE {_lit(_DIGITS_SHAPE)} THEN try_cast({t} AS BIGINT) END")


def ipv4_sql(c: str) -> str:
    """Spark SQL text of :func:`parse_ipv4` for column ``c``."""
    t = f"trim({_name(c)})"
    # An octet above 255 makes the sum NULL.
    add = "(sum, octet) -> sum * 256 + CASE WHEN CAST(octet AS INT) <= 255 THEN CAST(octet AS INT) END"
    return (
        f"CASE WHEN {t} RLIKE {_lit(_DOTTED_SHAPE)} THEN aggregate(split({t}, {_lit(OCTET_BREAK)}), 0L, {add}) "
        f"WHEN {t} RLIKE {_lit(_INTEGER_SHAPE)} AND CAST({t} AS BIGINT) <= {MAX_IPV4} THEN CAST({t} AS BIGINT) END"
    )


def ipv4_text(number: Column) -> Column:
    """The dotted quad of an address given as a number."""
    return F.concat_ws(".", *[F.shiftright(number, bits).bitwiseAND(F.lit(255)).cast("string") for bits in (24, 16, 8, 0)])


def parse_ipv4(c: str) -> Column:
    """IPv4 address as an unsigned number in a BIGINT, else NULL.

    Accepts the trimmed text as a dotted quad of four decimal parts 0-255 or
    as the decimal integer 0-4294967295; both forms name the same address.
    """
    return F.expr(ipv4_sql(c))
