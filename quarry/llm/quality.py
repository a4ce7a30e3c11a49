"""A quality classifier: regularised quadratic discriminant analysis of text statistics.

Each text becomes a short vector of statistics (shares of symbols, capitals,
digits and repeated words, word length and the like), transformed so that
each is roughly normal.  Both classes get a mean and a covariance, shrunk
towards the pooled covariance and its diagonal; a text's score is the
probability of class 1 from the difference of the two log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.shipping import ship_package
from quarry.llm.words import slices, text_bytes, word_bounds, word_hashes
from quarry.session import reliable_checkpoint

STATISTICS = ("symbols", "capitals", "digits", "repeats", "distinct", "punctuated", "word_length", "lines")
_BYTES = np.arange(256)
_ALNUM = np.array([chr(b).isalnum() or b > 127 for b in _BYTES])
_SPACE = np.isin(_BYTES, [32, 9, 10, 11, 12, 13])
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_KINDS = {"symbols": ~_ALNUM & ~_SPACE & ~np.isin(_BYTES, [ord(c) for c in ".,;:'-"]), "digits": (_BYTES >= 48) & (_BYTES <= 57)}


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of :data:`STATISTICS` per text; all 0 for a null or blank text."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_bounds(data, offsets)
    hashes, _ = word_hashes(texts, lower=True)
    n_words, n_bytes = np.diff(first), _sums(~_SPACE[data], offsets)
    text = np.repeat(np.arange(len(first) - 1), n_words)
    repeats = np.zeros(len(hashes))
    repeats[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort([hashes, text])
    new = np.ones(len(order))
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    share = lambda part, whole: np.arcsin(np.sqrt(np.clip(part / np.maximum(whole, 1), 0, 1)))
    columns = {kind: share(_sums(table[data], offsets), n_bytes) for kind, table in _KINDS.items()}
    inner = np.zeros(len(data), bool)
    inner[1:] = _CAPITAL[data[1:]] & ~_SPACE[data[:-1]]
    columns["capitals"] = share(_sums(inner, offsets), n_bytes)
    columns["repeats"] = share(_sums(repeats, first), n_words)
    columns["distinct"] = np.log1p(_sums(new, first)) / np.log1p(np.maximum(n_words, 1))
    columns["punctuated"] = share(_sums(~_ALNUM[data[ends - 1]], first), n_words + 5)
    columns["word_length"] = np.log1p(n_bytes / np.maximum(n_words, 1))
    columns["lines"] = share(_sums(data == 10, offsets), n_words + 5)
    return np.stack([columns[name] for name in STATISTICS], axis=1) * (n_words > 0)[:, None]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, x) for every row: its id and the statistics of its whole text."""
    ship_package(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = text_statistics(part.column("text"))
                x = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(STATISTICS), pa.int32()), pa.array(rows.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("id"), x], names=["id", "x"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(measure, "id LONG, x ARRAY<DOUBLE>")


@dataclass(frozen=True)
class Discriminant:
    """Means, inverse Cholesky factors and log determinants of classes 0 and 1."""

    log_odds: float
    means: tuple[np.ndarray, ...] = ()
    whiten: tuple[np.ndarray, ...] = ()
    log_dets: tuple[float, ...] = ()

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        odds = np.full(len(x), self.log_odds)
        for sign, mean, whiten, log_det in zip((-1, 1), self.means, self.whiten, self.log_dets, strict=False):
            odds += sign * -0.5 * (np.square((x - mean) @ whiten.T).sum(axis=1) + log_det)
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit_discriminant(labelled: DataFrame, to_pooled: float = 0.1, to_diagonal: float = 0.1) -> Discriminant:
    """Fit on (x, label) rows; all other labels than 0 and 1 are ignored.

    Only sums and sums of products are gathered, one row per class.  With a
    class missing, every text gets the smoothed share of class 1.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    x = [F.get("x", F.lit(i)) for i in range(d)]
    rows = labelled.filter("label IN (0, 1)").groupBy("label").agg(F.count("*").alias("n"), F.array(*[F.sum(c) for c in x]).alias("sums"), F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products")).collect()
    found = {int(r["label"]): r for r in rows}
    n = [found[k]["n"] if k in found else 0 for k in (0, 1)]
    log_odds = float(np.log((n[1] + 1) / (n[0] + 1)))
    if 0 in n:
        return Discriminant(log_odds)
    means, own = [], []
    for k in (0, 1):
        mean, second = np.array(found[k]["sums"]) / n[k], np.zeros((d, d))
        for (i, j), total in zip(pairs, found[k]["products"], strict=True):
            second[i, j] = second[j, i] = total / n[k]
        means.append(mean)
        own.append(second - np.outer(mean, mean))
    pooled = (n[0] * own[0] + n[1] * own[1]) / sum(n)
    whiten, log_dets = [], []
    for k in (0, 1):
        mixed = (1 - to_pooled) * own[k] + to_pooled * pooled
        mixed = (1 - to_diagonal) * mixed + to_diagonal * np.diag(np.diag(mixed)) + 1e-6 * np.eye(d)
        factor = np.linalg.cholesky(mixed)
        whiten.append(np.linalg.inv(factor))
        log_dets.append(float(2 * np.log(np.diag(factor)).sum()))
    return Discriminant(log_odds, tuple(means), tuple(whiten), tuple(log_dets))


def score_statistics(statistics: DataFrame, model: Discriminant) -> DataFrame:
    """(id, score) for every row of :func:`document_statistics`."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.score(x))], names=["id", "score"])

    return statistics.mapInArrow(score, "id LONG, score DOUBLE")


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Score every document, learning from the rows of ``labels`` that match by id.

    Returns (id, score), one row per document, empty and null texts included.
    Null labels and ids are not learnt from; a document with several labels
    counts once for each.  Other columns are ignored.
    """
    statistics = reliable_checkpoint(document_statistics(docs, id_col, text_col))
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label")).dropna()
    model = fit_discriminant(statistics.join(known, "id"))
    return score_statistics(statistics, model).withColumnRenamed("id", id_col)
