"""Scores of texts under a Katz back-off model of word pairs.

The probability of a word after its history is its Good-Turing discounted
count over the history's; an unseen pair backs off to the word's own
probability, weighted so that all words of the vocabulary and one unknown word
add up to exactly 1 after every history:

    P(w|v) = c*(vw) / c(v)                                    if vw was seen
    P(w|v) = (1 - sum of P(u|v) over seen u) * P(w) / (1 - sum of P(u) over the same u)

and likewise P(w) = c*(w) / N, with what the discounts leave for the unknown word.

Counts live in partitions by key range (see :mod:`~quarry.llm.blocks`).  Each
partition holds a random part of the words or histories and estimates its own
discounts from it, so no global pass comes in between.  A frequent history is
split by the word that follows; its sums are added up where they are used.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.blocks import in_blocks, pack, pack_sorted, shard_ranges, unpack, unpack_sorted
from quarry.llm.host_rules import split_words
from quarry.llm.words import mix, word_hashes

LARGEST_DISCOUNTED = 5
SPLIT_ABOVE = 1 << 20
END, START = np.uint64(1), np.uint64(2)
_FOLLOWER = np.uint64((1 << 40) - 1)
MESSAGE = "block LONG, shard LONG, parts ARRAY<BINARY>"
_MESSAGE = pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("parts", pa.list_(pa.binary()))])
SCORES = "id LONG, learnt BOOLEAN, n_tokens LONG, n_known LONG, base DOUBLE, score DOUBLE"


def discounts(counts: np.ndarray) -> np.ndarray:
    """Factor for each count from 0 to ``LARGEST_DISCOUNTED``, then for larger ones.

    Good-Turing estimates, scaled so that larger counts keep their value.
    Where too few keys allow no valid estimate, half a count is taken off
    small counts; where no count is small, a tenth is taken off the mean.
    """
    k = LARGEST_DISCOUNTED
    n = np.bincount(np.minimum(counts, k + 2).astype(np.int64), minlength=k + 3)[: k + 2].astype(float)
    found = np.ones(k + 2)
    r = np.arange(1, k + 1)
    if not n[1 : k + 1].any():
        found[k + 1] = 1 - 0.1 / max(counts.mean(), 1) if len(counts) else 1
        return found
    with np.errstate(all="ignore"):
        tail = (k + 1) * n[k + 1] / n[1]
        good = ((r + 1) * n[2 : k + 2] / n[1 : k + 1] / r - tail) / (1 - tail)
    found[1 : k + 1] = good if np.all((good > 0) & (good < 1)) else (r - 0.5) / r
    return found


def _discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * factors[np.minimum(counts, LARGEST_DISCOUNTED + 1).astype(np.int64)]


def _coded(values: np.ndarray) -> list[bytes]:
    """An array of few distinct values, as these and each one's place among them."""
    found, place = np.unique(values, return_inverse=True)
    return [pack(found), pack(place.astype(np.uint32))]


def _decoded(parts: list[bytes]) -> np.ndarray:
    return unpack(parts[0], np.float64)[unpack(parts[1], np.uint32)]


def _messages(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True) if rows else [[]] * 3, _MESSAGE, strict=True)], schema=_MESSAGE)


def _columns(table: pa.Table) -> list[tuple]:
    return list(zip(*[table.column(c).to_pylist() for c in ("block", "shard", "parts")], strict=True))


class _Block:
    """A block's tokens, its distinct words and pairs, and the messages about them."""

    def __init__(self, table: pa.Table, shard_bits: int, n_texts: int) -> None:
        self.shard_bits, self.n_texts = shard_bits, n_texts
        hashes, first = word_hashes(table.column("text"), lower=True)
        tokens = np.insert(hashes, first[1:], END)
        self.first = first + np.arange(len(first))
        self.learn = np.repeat(table.column("learn").to_numpy(), np.diff(self.first))
        self.words, self.word = np.unique(tokens, return_inverse=True)

    def send_words(self) -> list[tuple[int, list[bytes]]]:
        counts = np.bincount(self.word, self.learn, len(self.words)).astype(np.uint32)
        return [(shard, [pack_sorted(self.words[part]), pack(counts[part])]) for shard, part in shard_ranges(self.words, 64, self.shard_bits)]

    def learn_words(self, told: dict[int, list[bytes]]) -> None:
        """Take the corpus's counts of the words, and work out the distinct pairs."""
        self.count, self.star = np.zeros(len(self.words), np.int64), np.zeros(len(self.words))
        for shard, part in shard_ranges(self.words, 64, self.shard_bits):
            self.count[part] = unpack(told[shard][0], np.uint32)
            self.star[part] = _discounted(self.count[part], unpack(told[shard][1], np.float64))
        n = len(self.words)
        before = np.append(n, self.word[:-1])
        before[self.first[:-1]] = n
        codes, self.pair = np.unique(before * np.int64(n + 1) + self.word, return_inverse=True)
        history, self.follower = codes // (n + 1), codes % (n + 1)
        names, seen = np.append(self.words, START), np.append(self.count, self.n_texts)
        pieces = 1 + seen // SPLIT_ABOVE
        name = lambda v, piece: mix(names[v] + piece.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        own = name(history, (self.words[self.follower] >> np.uint64(8)) % pieces[history].astype(np.uint64))
        # Every piece of a split history is asked for, also without a pair here.
        used = np.unique(history)
        owners = np.repeat(used, pieces[used])
        piece = np.arange(len(owners)) - np.repeat(np.cumsum(pieces[used]) - pieces[used], pieces[used])
        self.asked, place = np.unique(name(owners, piece), return_index=True)
        self.owner, self.history = owners[place], history
        entry = np.searchsorted(self.asked, own)
        self.order = np.lexsort([self.words[self.follower] & _FOLLOWER, entry])
        self.sizes = np.bincount(entry, minlength=len(self.asked))

    def _parts(self):
        upto = np.concatenate([[0], np.cumsum(self.sizes)])
        for shard, part in shard_ranges(self.asked, 64, self.shard_bits):
            yield shard, part, self.order[upto[part.start] : upto[part.stop]]

    def send_pairs(self) -> list[tuple[int, list[bytes]]]:
        counts = np.bincount(self.pair, self.learn, len(self.follower)).astype(np.uint32)
        out = []
        for shard, part, pairs in self._parts():
            words = self.follower[pairs]
            out.append((shard, [pack_sorted(self.asked[part]), pack(self.sizes[part].astype(np.uint32)), pack(self.words[words] & _FOLLOWER), pack(counts[pairs]), *_coded(self.star[words])]))
        return out

    def score(self, told: dict[int, list[bytes]], n_tokens: int) -> tuple[np.ndarray, np.ndarray]:
        """log10 of each token's P(w|v), but for the unknown word's own probability, and of its count plus 0.1."""
        counts, stars = np.zeros(len(self.follower), np.int64), np.zeros(len(self.follower))
        sums = np.zeros((3, len(self.words) + 1))
        for shard, part, pairs in self._parts():
            count, factors, *totals = told[shard]
            counts[pairs] = unpack(count, np.uint32)
            stars[pairs] = _discounted(counts[pairs], unpack(factors, np.float64))
            for k, total in enumerate(totals):
                np.add.at(sums[k], self.owner[part], unpack(total, np.float32 if k else np.uint64))
        total, kept, lower = sums
        left = np.maximum(total - kept, 0.5)  # a history of large counts only keeps half a count for the rest
        whole = kept + left
        with np.errstate(all="ignore"):
            weight = np.where(total > 0, left / whole / np.maximum(1 - lower / max(n_tokens, 1), 1e-9), 1.0)
            own = np.where(self.count > 0, self.star / max(n_tokens, 1), 1.0)
            p = np.where(counts > 0, stars / whole[self.history], weight[self.history] * own[self.follower])
        return np.log10(p)[self.pair], np.log10(self.count + 0.1)[self.word]


def _merge_words(table: pa.Table) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
    sent = [(block, shard, unpack_sorted(keys, np.uint64), unpack(counts, np.uint32)) for block, shard, (keys, counts) in _columns(table)]
    _, place = np.unique(np.concatenate([s[2] for s in sent]), return_inverse=True)
    totals = np.bincount(place, np.concatenate([s[3] for s in sent])).astype(np.int64)
    return sent, place, totals, discounts(totals[totals > 0])


def _answer_words(key: tuple, table: pa.Table) -> pa.Table:
    sent, place, totals, factors = _merge_words(table)
    parts = np.split(totals[place].astype(np.uint32), np.cumsum([len(s[2]) for s in sent])[:-1])
    return _messages([(s[0], s[1], [pack(part), pack(factors)]) for s, part in zip(sent, parts, strict=True)])


def _sum_words(key: tuple, table: pa.Table) -> pa.Table:
    _, _, totals, factors = _merge_words(table)
    return pa.table({"v": [int((totals > 0).sum())], "kept": [float(_discounted(totals, factors).sum())]})


def _answer_pairs(key: tuple, table: pa.Table) -> pa.Table:
    sent = _columns(table)
    asked, sizes, words, counts = ([unpack_sorted(p[k], np.uint64) if k == 0 else unpack(p[k], np.uint64 if k == 2 else np.uint32) for _, _, p in sent] for k in range(4))
    stars = np.concatenate([_decoded(p[4:]) if p[2] else np.zeros(0) for _, _, p in sent])
    names, entry = np.unique(np.concatenate(asked), return_inverse=True)
    owner, word = np.repeat(entry, np.concatenate(sizes)), np.concatenate(words)
    order = np.lexsort([word, owner])
    new = np.ones(len(order), bool)
    new[1:] = (owner[order][1:] != owner[order][:-1]) | (word[order][1:] != word[order][:-1])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    totals = np.bincount(group, np.concatenate(counts), new.sum()).astype(np.int64)
    heads = order[new]
    factors = discounts(totals[totals > 0])
    sums = [np.bincount(owner[heads], x, len(names)) for x in (totals, _discounted(totals, factors), stars[heads] * (totals > 0))]
    out, at, row = [], 0, 0
    for (block, shard, _), own, held in zip(sent, asked, words, strict=True):
        mine = entry[at : at + len(own)]
        out.append((block, shard, [pack(totals[group[row : row + len(held)]].astype(np.uint32)), pack(factors), pack(sums[0][mine].astype(np.uint64)), *(pack(s[mine].astype(np.float32)) for s in sums[1:])]))
        at, row = at + len(own), row + len(held)
    return _messages(out)


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text under a model of the texts for which ``learn`` holds.

    Tokens are the text's words, with A to Z in lower case, and one end token.
    Returns the id, learnt, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under single words with 0.1
    added to each count) and score (the model's log10 probability).  A null
    text has only its end token.  With nothing to learn from, every token is
    the unknown word, which then has probability 1.  Other columns are ignored.
    """
    chosen = F.coalesce(learn, F.lit(False))
    n_words = F.size(split_words(F.coalesce(F.col(text_col), F.lit("")))) + F.lit(1)
    n_tokens, n_texts = (x or 0 for x in docs.filter(chosen).agg(F.sum(n_words), F.count("*")).first())
    blocks, n_blocks, _ = in_blocks(docs, id_col, text_col, chosen.alias("learn"))
    bits = math.ceil(math.log2(n_blocks))

    def send_words(key: tuple, table: pa.Table) -> pa.Table:
        return _messages([(key[0].as_py(), *x) for x in _Block(table, bits, n_texts).send_words()])

    def informed(table: pa.Table, answers: list[tuple]) -> _Block:
        block = _Block(table, bits, n_texts)
        block.learn_words({shard: parts for _, shard, parts in answers if len(parts) == 2})
        return block

    def send_pairs(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        return _messages([(key[0].as_py(), *x) for x in informed(table, _columns(answers)).send_pairs()])

    def score(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        told = _columns(answers)
        block = informed(table, told)
        model, base = block.score({shard: parts for _, shard, parts in told if len(parts) > 2}, n_tokens)
        add = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[block.first])
        known = add(block.count[block.word] > 0)
        return pa.table({"id": table.column("id"), "learnt": table.column("learn"), "n_tokens": np.diff(block.first), "n_known": known.astype(np.int64), "base": add(base), "score": add(model)})

    words = blocks.groupBy("block").applyInArrow(send_words, MESSAGE)
    told = words.groupBy("shard").applyInArrow(_answer_words, MESSAGE)
    pairs = blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(send_pairs, MESSAGE)
    answers = told.union(pairs.groupBy("shard").applyInArrow(_answer_pairs, MESSAGE))
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORES)
    # The vocabulary's size and the unknown word's probability only add a constant per token.
    whole = words.groupBy("shard").applyInArrow(_sum_words, "v LONG, kept DOUBLE").agg(F.coalesce(F.sum("v"), F.lit(0)).alias("v"), F.coalesce(F.sum("kept"), F.lit(0.0)).alias("kept"))
    unknown = F.when(F.lit(n_tokens > 0), F.greatest(1 - F.col("kept") / F.lit(max(n_tokens, 1)), F.lit(1e-300))).otherwise(1.0)
    n = F.lit(n_tokens).cast("long")
    return scored.crossJoin(F.broadcast(whole)).select(
        F.col("id").alias(id_col), "learnt", "n_tokens", "n_known", n.alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.log10(n + 0.1 * (F.col("v") + 1))).alias("base_score"),
        (F.col("score") + (F.col("n_tokens") - F.col("n_known")) * F.log10(unknown)).alias("score"),
    )
