"""Quality rules for documents, made stricter on hosts that often break them.

Every document is measured once with column expressions.  Two base rules
reject it outright: too few words, or too many of them in repeated passages.
Softer rules (symbols between words, repeated lines) have limits that fall with
the host's share of failing documents: what clearly breaks them is rejected on
any host, a borderline document only on a worse one.  The share is shrunk
towards the rate of all hosts, so that a host with few documents is not judged
by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def split_words(text: Column) -> Column:
    """Runs of characters other than white space."""
    return F.array_remove(F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "")


def repeated_lines(text: Column) -> Column:
    """Number of lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0)
    return _with(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def _covered(starts: Column) -> Column:
    """Number of words in windows that begin at these places, in ascending order."""
    add = lambda state, at: F.struct((state["n"] + F.least(F.lit(WINDOW), at - state["last"])).alias("n"), at.alias("last"))
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(starts, start, add, lambda state: state["n"])


def _repeated_starts(windows: Column) -> Column:
    """Places of the values that occur twice or more, in ascending order."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda found, k, x: F.coalesce(F.get(found, k)["h"] == x["h"], F.lit(False))
    twice = lambda found: F.filter(found, lambda x, k: same(found, k - 1, x) | same(found, k + 1, x))
    return F.sort_array(F.transform(_with(placed, twice), lambda x: x["i"]))


def repeated_words(words: Column) -> Column:
    """Number of words in windows of eight that occur twice or more in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - WINDOW + 1), lambda i: F.xxhash64(F.slice(h, i, WINDOW)))
    count = lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered(_repeated_starts(w)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(_with(_with(hashes, windows), count))


def measure_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """(id, host) and :data:`MEASURES` of every row's whole text; a null text has no words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), text.alias("text"))
    long = {"n_symbols": F.length("text") - F.length(F.translate("text", SYMBOLS, "")), "word_chars": F.length(F.translate("text", WHITE_SPACE, "")), "n_dup_lines": repeated_lines(F.col("text"))}
    both = _with(split_words(F.col("text")), lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    measured = rows.select("id", "host", both.alias("w"), *[c.cast("long").alias(name) for name, c in long.items()])
    return measured.select("id", "host", *[(F.col(f"w.{m}").cast("long") if m in ("n_words", "n_repeat_words") else F.col(m)).alias(m) for m in MEASURES])


def judge_hosts(measured: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """(host, n_documents, failure_rate, poor_host) from measured documents with ``failed``.

    Rates are shrunk by a beta prior with the mean of all documents.  Its
    spread is that of the hosts' own rates, less what chance alone makes of
    them: where hosts have few documents each, no host is judged by those.
    """
    hosts = measured.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("k"))
    n, k = F.col("n").cast("double"), F.col("k").cast("double")
    found = hosts.agg(F.count("*"), F.sum(n), F.sum(k), F.sum(k * k / n), F.sum(n * n)).first()
    n_hosts, total, failed, squares, sizes = (float(x or 0) for x in found)
    mean = min(max(failed / max(total, 1.0), 1e-6), 1 - 1e-6)
    chance = (n_hosts - 1) * mean * (1 - mean)
    between = (squares - total * mean * mean - chance) / max(total - sizes / max(total, 1.0), 1e-9)
    weight = min(max(mean * (1 - mean) / between - 1, 1.0), 1e6) if between > 0 else 1e6
    shrunk = (F.col("k") + F.lit(mean * weight)) / (F.col("n") + F.lit(weight))
    return hosts.select("host", F.col("n").alias("n_documents"), shrunk.alias("failure_rate"), (shrunk > max_rate).alias("poor_host"))


def breaks_soft_rules(strictness: Column | float = 1.0) -> Column:
    """Whether a measured document has too many symbols or repeated lines; the limits are divided by ``strictness``."""
    factor = F.lit(strictness) if isinstance(strictness, float) else strictness
    return (10 * F.col("n_symbols") * factor > F.col("word_chars")) | (100 * F.col("n_dup_lines") * factor > 10 * F.col("n_words"))


def apply_host_rules(docs: DataFrame, max_rate: float = 0.5, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Measure and judge every document; one row per input row.

    Returns the id, :data:`MEASURES`, base_failed, soft_failed (by the limits of
    a host without failures), the host's shrunk failure_rate, poor_host and
    kept.  The soft limits fall evenly with the failure rate, down to half of
    them at ``max_rate`` and on all poorer hosts.  Documents without a host
    form a host of their own.  Other columns are ignored.
    """
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = measure_documents(docs, id_col, text_col, host_col).withColumns({"base_failed": base, "soft_failed": breaks_soft_rules()})
    measured = reliable_checkpoint(measured.withColumn("failed", F.col("base_failed") | F.col("soft_failed")))
    hosts = judge_hosts(measured, max_rate).withColumnRenamed("host", "judged")
    joined = measured.join(hosts, F.col("host").eqNullSafe(F.col("judged")), "left")
    strictness = F.when(F.col("failure_rate") >= max_rate, 2.0).otherwise(1 / (1 - F.col("failure_rate") / (2 * max_rate)))
    kept = ~F.col("base_failed") & ~breaks_soft_rules(strictness)
    return joined.select(F.col("id").alias(id_col), *MEASURES, "base_failed", "soft_failed", "failure_rate", "poor_host", kept.alias("kept"))
