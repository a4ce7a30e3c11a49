"""Phrases whose words occur together more often than their parts suggest.

Every word starts a suffix, its first words are phrases.  Texts are read in
slices; a slice sends its distinct phrases of one word, two words and so on,
with their counts, to the part that all their words lead to.  So a phrase is
counted in one place, and the followers of a frequent word spread over all
parts.  A part sorts pointers to what it was sent by multikey three-way
quicksort: partitions by the first word, the equal ones by the second, and so
on.  The last equal partitions are phrases and their sizes the counts;
partitions too small to hold a frequent phrase are abandoned at once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.blocks import pack, unpack
from quarry.llm.memory import give_back
from quarry.llm.shipping import ship_package
from quarry.llm.words import mix, slices, text_bytes, word_bounds, word_hashes
from quarry.operators.windows import group_row_number
from quarry.session import reliable_checkpoint

SLICE = 16 << 20
PART_BYTES = 12 << 20
STEP_BITS = 8
# Phrases whose parts are worked out together.
TOGETHER = 1 << 17
# Letters in lower case; what ends a piece as a newline, a tab as a space.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[[11, 12, 13, *b".,;:!?"]] = 10
FOLD[9] = 32
MESSAGE = "lang STRING, part LONG, words BINARY, phrases BINARY, counts BINARY"
_MESSAGE = pa.schema([("lang", pa.string()), ("part", pa.int64()), ("words", pa.binary()), ("phrases", pa.binary()), ("counts", pa.binary())])


def split_pieces(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words of a text column, the number of the piece that each is in, and each text's first word."""
    data, offsets = text_bytes(texts)
    data = FOLD[data]
    starts, ends, first = word_bounds(data, offsets)
    # A piece starts with the first word of a text and the first after a break.
    fresh = np.zeros(len(starts) + 1, bool)
    fresh[first[:-1]] = True
    fresh[np.searchsorted(starts, np.flatnonzero(data == 10))] = True
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = data[(data != 10) & (data != 32)]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters)])
    found = words.dictionary_encode()
    # In the order of the alphabet, words compress better.
    order = pc.sort_indices(found.dictionary).to_numpy()
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    return pa.DictionaryArray.from_arrays(pa.array(rank[found.indices.to_numpy()]), found.dictionary.take(pa.array(order))), np.cumsum(fresh[:-1]), first


def distinct_phrases(codes: np.ndarray, piece: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct phrases of up to ``most`` words, a column of word codes from 1 each (0: no word), and their counts."""
    width, found, counts = int(codes.max(initial=0)) + 2, [], []
    at, group = np.arange(len(codes)), np.zeros(len(codes), np.int64)
    known = np.zeros((0, 1), np.int32)
    for k in range(most):
        within = at + k < len(codes)
        at, group = at[within], group[within]
        within = piece[at + k] == piece[at]
        at, group = at[within], group[within]
        keys, group, n = np.unique(group * width + codes[at + k] + 1, return_inverse=True, return_counts=True)
        known = np.vstack([known[:, keys // width], (keys % width).astype(np.int32)])
        found.append(np.vstack([known, np.zeros((most - k - 1, len(keys)), np.int32)]))
        counts.append(n)
    return np.hstack(found), np.concatenate(counts)


def frequent_phrases(phrases: np.ndarray, counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """A pointer to each phrase that counts ``least`` or more in all, and its count.

    ``phrases`` has a row for each word.  All partitions of a depth are split
    together: ``pointers`` holds them end to end, ``sizes`` their lengths.
    """

    def keep(pointers: np.ndarray, part: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        totals = np.bincount(part, counts[pointers], n)
        enough = totals >= least
        return pointers[enough[part]], np.bincount(part, minlength=n)[enough], totals[enough].astype(np.int64)

    # Phrases come in sorted runs, where a pivot at a fixed place may be the largest value each time.
    random = np.random.default_rng(0)
    pointers = np.arange(phrases.shape[1], dtype=np.int32)
    pointers, sizes, totals = keep(pointers, np.zeros(len(pointers), np.int8), 1)
    for word in phrases:
        equal = []
        while len(pointers):
            n, ends = len(sizes), np.cumsum(sizes)
            part, value = np.repeat(np.arange(n, dtype=np.int32), sizes), word[pointers]
            pivot = value[ends - 1 - random.integers(0, sizes)][part]
            same, less, more = value == pivot, value < pivot, value > pivot
            equal.append(keep(pointers[same], part[same], n))
            rest = [keep(pointers[side], part[side], n) for side in (less, more)]
            pointers, sizes = (np.concatenate([r[i] for r in rest]) for i in (0, 1))
        pointers, sizes, totals = (np.concatenate([e[i] for e in equal]) if equal else np.zeros(0, np.int64) for i in (0, 1, 2))
    return pointers[np.cumsum(sizes) - sizes], totals


def _pack_words(words: pa.Array) -> bytes:
    """Words as lines of one compressed text."""
    lines = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), pa.scalar(b"\n", words.type))
    return zstandard.compress(lines[0].as_buffer(), 3)


def _unpack_words(data: bytes) -> pa.Array:
    """The words that :func:`_pack_words` was given, one at least."""
    text = np.frombuffer(zstandard.decompress(data) + b"\n", np.uint8)
    ends = np.flatnonzero(text == 10)
    bounds = np.concatenate([[0], ends - np.arange(len(ends))])
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(text[text != 10])])


def _parts(phrases: np.ndarray, hashes: np.ndarray, done: int, bits: int, n_parts: int | None = None) -> np.ndarray:
    """The part of ``n_parts`` that each phrase's words lead to, given the words' hashes: ``bits`` bits of its number after the first ``done``."""
    n_parts = n_parts or 1 << (done + bits)
    left = (n_parts - 1).bit_length() - done - bits
    part = np.zeros(phrases.shape[1], np.uint16)
    for at in range(0, len(part) if bits else 0, TOGETHER):
        some = phrases[:, at : at + TOGETHER]
        route = np.zeros(some.shape[1], np.uint64)
        for word in some:
            route = mix(route * np.uint64(31) + hashes[word])
        number = (route >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)
        part[at : at + TOGETHER] = number >> np.uint64(left) & np.uint64((1 << bits) - 1)
    return part


def _send(lang: str, prefix: int, words: pa.Array, phrases: np.ndarray, counts: np.ndarray, done: int, bits: int, n_parts: int | None = None) -> Iterator[dict]:
    """Messages to the parts below ``prefix`` (of ``done`` bits) that the phrases' words lead to, by ``bits`` bits more."""
    hashes = np.concatenate([np.zeros(1, np.uint64), word_hashes(words.cast(pa.large_string()))[0]])
    part = _parts(phrases, hashes, done, bits, n_parts)
    order = np.argsort(part, kind="stable")
    bounds = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=1 << bits))])
    phrases, counts = np.take(phrases, order, axis=1), counts[order].astype(np.int64)
    place = np.zeros(len(words) + 1, np.int32)
    for k in range(1 << bits):
        codes = phrases[:, bounds[k] : bounds[k + 1]]
        if codes.shape[1]:
            place[:] = 0
            place[codes] = 1
            place[0] = 0
            used = np.flatnonzero(place)
            place[used] = np.arange(1, len(used) + 1)
            yield {"lang": lang, "part": (prefix << bits) + k, "words": _pack_words(words.take(pa.array(used - 1))), "phrases": pack(place[codes].reshape(-1)), "counts": pack(counts[bounds[k] : bounds[k + 1]])}


def _step(n_parts: int, done: int, step_bits: int) -> tuple[int, int]:
    """How many bits of the number of one of ``n_parts`` are known after ``done``, and how many the next step adds."""
    bits = (n_parts - 1).bit_length()
    return min(bits, done), min(bits, done + step_bits) - min(bits, done)


def _read_slice(batch: pa.RecordBatch, most: int, n_parts: dict[str, int], step_bits: int) -> Iterator[pa.RecordBatch]:
    """Messages with the phrases of some texts, a batch for each language."""
    words, piece, first = split_pieces(batch.column("text"))
    codes, langs = words.indices.to_numpy(), batch.column("lang").dictionary_encode()
    lang = np.repeat(langs.indices.to_numpy(), np.diff(first))
    for k, name in enumerate(langs.dictionary.to_pylist()):
        own = lang == k
        if own.any():
            n = n_parts.get(name, 1)
            yield pa.RecordBatch.from_pylist(list(_send(name, 0, words.dictionary, *distinct_phrases(codes[own], piece[own], most), *_step(n, 0, step_bits), n)), _MESSAGE)


def _receive(table: pa.Table, most: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words, phrases and counts of several messages together; a phrase may come more than once."""
    texts, sent, counts = (table.column(c).to_pylist() for c in ("words", "phrases", "counts"))
    words, counts = [_unpack_words(text) for text in texts], [unpack(count, np.int64) for count in counts]
    sizes, both = [len(own) for own in words], pa.chunked_array(words).combine_chunks().dictionary_encode()
    del words
    codes, counts, bounds = both.indices.to_numpy().astype(np.int32) + 1, np.concatenate(counts), np.cumsum([0, *map(len, counts)])
    # Filled message by message, so that the phrases are never held twice.
    phrases, known = np.empty((most, len(counts)), np.int32), 0
    for size, data, at, end in zip(sizes, sent, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        code = np.concatenate([np.zeros(1, np.int32), codes[known : known + size]])
        phrases[:, at:end] = code[unpack(data, np.int32).reshape(most, -1)]
        known += size
    give_back()
    return both.dictionary, phrases, counts


def _passing(most: int, done: int, n_parts: dict[str, int], step_bits: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Merges messages to one part and sends them on to the parts below it."""

    def pass_on(key: tuple, table: pa.Table) -> pa.Table:
        n = n_parts.get(key[0].as_py(), 1)
        return pa.Table.from_pylist(list(_send(key[0].as_py(), key[1].as_py(), *_receive(table, most), *_step(n, done, step_bits), n)), _MESSAGE)

    return pass_on


def count_phrases(docs: DataFrame, most: int = 3, least: int = 10, text_col: str = "text", lang_col: str = "lang", part_bytes: int = PART_BYTES, step_bits: int = STEP_BITS) -> DataFrame:
    """(lang, phrase, n_words, a): phrases of up to ``most`` words that occur ``least`` times or more in their language.

    A to Z are read as lower case.  Full stops, commas, colons, semicolons,
    exclamation and question marks and line ends part pieces; spaces and tabs
    part a piece's words.  A phrase lies in one piece; overlapping occurrences
    count.  A missing language is ``und``, a null text has no words.

    A part takes up to about ``part_bytes`` of one language's text.  Each part
    is told the words that it gets anew, so there are no more parts than that.
    With more than 2 ** ``step_bits`` parts, phrases get there in several
    steps, so that no slice writes to all parts.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sizes = rows.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")).filter(F.col("size") > part_bytes)
    n_parts = {lang: math.ceil(size / part_bytes) for lang, size in sizes.collect()}
    bits = (max(n_parts.values(), default=1) - 1).bit_length()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", SLICE)):
            yield from _read_slice(batch, most, n_parts, step_bits)
            give_back()

    sent, done = rows.mapInArrow(read, MESSAGE), min(bits, step_bits)
    while done < bits:
        some = F.pmod(F.xxhash64("phrases", "counts"), F.lit(1 << (bits - done)))
        sent = sent.groupBy("lang", "part", some.alias("some")).applyInArrow(_passing(most, done, n_parts, step_bits), MESSAGE)
        done += step_bits

    def count(key: tuple, table: pa.Table) -> pa.Table:
        words, phrases, counts = _receive(table, most)
        pointers, totals = frequent_phrases(phrases, counts, least)
        found = phrases[:, pointers]
        columns = [words.take(pa.array(word - 1, mask=word == 0)) for word in found]
        joined = pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.large_binary()), null_handling="skip")
        del words, phrases, counts, columns
        give_back()
        return pa.table({"lang": pa.array([key[0].as_py()] * len(joined), pa.string()), "phrase": joined.cast(pa.string()), "n_words": pa.array((found > 0).sum(axis=0), pa.int32()), "a": pa.array(totals, pa.int64())})

    return sent.groupBy("lang", "part").applyInArrow(count, "lang STRING, phrase STRING, n_words INT, a LONG")


def _runs(words: Column, size: Column, shortest: int) -> Column:
    """The phrases of at least ``shortest`` words within a phrase, itself left out."""
    of = lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.array_join(F.slice(words, at, n), " "))
    return F.flatten(F.transform(F.sequence(F.lit(shortest), size - 1), of))


def score_phrases(counts: DataFrame, share: int = 50) -> DataFrame:
    """(lang, phrase, a, l, r, score) of the phrases of two words or more in the result of :func:`count_phrases`.

    Cut in two, a phrase scores 1,000,000 * a * a / (l * r), rounded down,
    where l and r are the counts of its halves; the lowest-scoring cut counts,
    of equal ones the first.  A phrase is left out if a longer one contains it
    and occurs at least ``share`` percent as often.
    """
    counts = reliable_checkpoint(counts)
    known = lambda name, count: counts.select(F.col("lang").alias(f"{name}_lang"), F.col("phrase").alias(name), F.col("a").alias(count))
    words = counts.withColumn("words", F.split("phrase", " "))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = words.filter("n_words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("tail"))
    for name, count in (("head", "l"), ("tail", "r")):
        other = known("of", count)
        cuts = cuts.join(other, (F.col("lang") == F.col("of_lang")) & (F.col(name) == F.col("of"))).drop("of_lang", "of", name)
    wide = lambda c: F.col(c).cast("decimal(16,0)")
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (wide("a") * wide("a")), wide("l") * wide("r"))
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))
    inner = words.filter("n_words > 2").select(F.col("lang").alias("of_lang"), F.explode(_runs(F.col("words"), F.col("n_words"), 2)).alias("of"), "a")
    longest = inner.groupBy("of_lang", "of").agg(F.max("a").alias("longer"))
    hidden = (F.col("lang") == F.col("of_lang")) & (F.col("phrase") == F.col("of")) & (100 * F.col("longer") >= share * F.col("a"))
    return best.join(longest, hidden, "left_anti").select("lang", "phrase", "a", "best.l", "best.r", "best.score")


def mine_collocations(docs: DataFrame, most: int = 3, least: int = 10, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases: (lang, rank, phrase, a, l, r, n, score).

    See :func:`count_phrases` and :func:`score_phrases`.  Phrases are ranked by
    score, then count, then in the order of their bytes; ``n`` is the number of
    words in the language.  Repeated rows count like others, an empty table or
    one without frequent phrases has no rows, other columns are ignored.
    """
    scored = score_phrases(count_phrases(docs, most, least, text_col, lang_col))
    ranked = group_row_number(scored, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], "rank").filter(F.col("rank") <= top)
    n_words = F.regexp_count(F.col(text_col), F.lit(r"[^ \t\n-\r.,;:!?]+"))
    sizes = docs.groupBy(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("of")).agg(F.sum(n_words.cast("long")).alias("n"))
    return ranked.join(sizes, F.col("lang") == F.col("of")).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
