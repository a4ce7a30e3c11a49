"""Several distinct random segmentations of a text into subword pieces.

All ways to cut a text into pieces form a lattice; a segmentation's
probability is the normalised product of its pieces' weights.  Adding Gumbel
noise to every segmentation's log probability and taking the k largest is
sampling k of them without replacement.

The largest noisy value of a set of segmentations depends on the set's total
probability only, and which member holds it is an ordinary draw from the set.
So a best-first search keeps sets with their largest values.  It takes the
best set, draws the member that holds the value, and splits what is left by the
first piece that differs from that member.  The new sets' values are drawn
below the one just taken, so the values are exact bounds and the search meets
the k largest without listing the rest.

Each distinct word has a lattice of its own.  A batch's lattices are worked out
together, and all its texts take each step of the search together, as array
operations.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.shipping import ship_package
from quarry.llm.words import mix, slices, text_bytes

SPACE = "▁"
# Bytes of text searched together.
TOGETHER = 1 << 20
# Pieces after a split whose noise is drawn at first; more are only where these don't settle the order.
WINDOW = 256
# Leading bits by which steps of the prefix tree are found.
NEAR_BITS = 18
# No noise drawn from 32 random bits is larger.
MOST_NOISE = 23.0
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """A number between 0 and 1, both excluded, for each seed."""
    return ((mix(seeds) >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


def _gumbel(seeds: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(((mix(seeds) >> np.uint64(32)).astype(np.float64) + 0.5) * 2.0**-32))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, end to end."""
    sizes = ends - starts
    upto = np.cumsum(sizes)
    return np.arange(upto[-1] if len(upto) else 0) + np.repeat(starts - upto + sizes, sizes)


class Sample(NamedTuple):
    """The nth segmentations of several texts; ``first`` tells where each one's ids start."""

    texts: np.ndarray
    ids: np.ndarray
    first: np.ndarray
    log_prob: np.ndarray
    inclusion: np.ndarray


class Lattices(NamedTuple):
    """The ways to cut some words: places in the words, and the pieces that may follow each place.

    Place 0 is the end of every word.  A piece has an id, a log probability, the
    log probability of all others at its place, its place, the place that it
    leads to, and the probability of its place's pieces up to it, added to the
    place's number.  ``first`` tells where each place's pieces start.
    """

    id: np.ndarray
    log_prob: np.ndarray
    others: np.ndarray
    place: np.ndarray
    to: np.ndarray
    upto: np.ndarray
    first: np.ndarray

    def walk(self, places: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw pieces from each place to the end of its word: all of them end to end, and how many each took."""
        taken, steps = np.zeros(len(places), np.int64), []
        going = np.flatnonzero(places)
        at, seeds = places[going], seeds[going]
        while len(going):
            chance = at + _uniform(seeds)
            piece = self.first[at]
            # Most places have few pieces, so stepping over them beats a search of the whole table.
            past = np.flatnonzero(self.upto[piece] <= chance)
            while len(past):
                piece[past] += 1
                past = past[self.upto[piece[past]] <= chance[past]]
            steps.append((going, piece))
            taken[going] += 1
            at = self.to[piece]
            on = np.flatnonzero(at)
            going, at, seeds = going[on], at[on], seeds[on] + _STEP
        first = np.cumsum(taken) - taken
        drawn = np.empty(int(taken.sum()), np.int64)
        for k, (where, piece) in enumerate(steps):
            drawn[first[where] + k] = piece
        return drawn, taken


class Vocabulary:
    """Weighted pieces, found in many words at once.

    ``pieces`` maps a piece to its id and log weight; a character without one is
    spelt in bytes, each of the log weight ``rarest``.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], byte: list[int], rarest: float) -> None:
        self.byte, self.rarest = byte, rarest
        # A prefix tree: nodes are numbered, and a step is a node and a letter.
        letters = {c: i + 1 for i, c in enumerate(sorted({c for piece in pieces for c in piece}))}
        self.letter = np.zeros(0x110000, np.int64)
        self.letter[[ord(c) for c in letters]] = list(letters.values())
        self.n_letters = len(letters) + 1
        nodes, steps = {"": 0}, {}
        for piece in pieces:
            for n in range(1, len(piece) + 1):
                if piece[:n] not in nodes:
                    nodes[piece[:n]] = len(nodes)
                    steps[nodes[piece[: n - 1]] * self.n_letters + letters[piece[n - 1]]] = nodes[piece[:n]]
        # Multiplied by an odd number, steps spread evenly, and their first bits tell where they are in the sorted array.
        spread = np.array(list(steps), np.uint64) * _STEP
        order = np.argsort(spread)
        self.steps, self.leads = np.append(spread[order], ~np.uint64(0)), np.append(np.array(list(steps.values()))[order], 0)
        self.near = np.searchsorted(self.steps, np.arange(1 << NEAR_BITS, dtype=np.uint64) << np.uint64(64 - NEAR_BITS))
        self.alone = np.array([0, *(nodes[c] for c in letters)])
        self.piece, self.weight = np.full(len(nodes), -1), np.zeros(len(nodes))
        for piece, (number, weight) in pieces.items():
            self.piece[nodes[piece]], self.weight[nodes[piece]] = number, weight

    def _follow(self, nodes: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which nodes have a step by their letter, and where those steps lead."""
        key = (nodes * self.n_letters + letters).astype(np.uint64) * _STEP
        step = self.near[key >> np.uint64(64 - NEAR_BITS)]
        past = np.flatnonzero(self.steps[step] < key)
        while len(past):
            step[past] += 1
            past = past[self.steps[step[past]] < key[past]]
        known = np.flatnonzero(self.steps[step] == key)
        return known, self.leads[step[known]]

    def lattices(self, words: pa.Array) -> tuple[Lattices, np.ndarray]:
        """The lattices of distinct words, and each word's first place."""
        # Places are numbered by how many characters follow them, so that sums over the rest of a word exist before they are needed.
        sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
        order = np.argsort(-sizes, kind="stable")
        longer = len(words) - np.searchsorted(np.sort(sizes), np.arange(1, sizes.max() + 1))
        base = np.concatenate([[1, 1], 1 + np.cumsum(longer)])
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        text = np.frombuffer(text_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32)
        letter = np.append(self.letter[text], 0)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))
        row = np.repeat(rank, sizes)
        n_places = len(text) + 1
        place = base[left] + row

        at, node, length, found, count = np.arange(len(text)), np.zeros(0, np.int64), 0, [], np.zeros(n_places, np.int64)
        while len(at):
            if length:
                known, node = self._follow(node, letter[at + length])
                at = at[known]
            else:
                at, node = np.flatnonzero(letter), self.alone[letter[letter > 0]]
            length += 1
            whole = self.piece[node] >= 0
            of, ends = at[whole], node[whole]
            if length == 1:
                alone = np.zeros(len(text), bool)
                alone[of] = True
                spelt = np.flatnonzero(~alone)
                data = [chr(c).encode("utf-8", "replace") for c in text[spelt].tolist()]
                found.append((spelt, np.array([self.byte[d[0]] for d in data], np.int64), self.rarest * np.array([len(d) for d in data], np.float64), 1, np.zeros(len(spelt), np.int64)))
                count[place[spelt]] = 1
            found.append((of, self.piece[ends], self.weight[ends], length, count[place[of]]))
            count[place[of]] += 1
            on = left[at] > length
            at, node = at[on], node[on]

        first = np.concatenate([[0], np.cumsum(count)])
        n = int(first[-1])
        number, weight, to = np.empty(n, np.int64), np.empty(n), np.empty(n, np.int64)
        for of, piece, log_weight, length, nth in found:
            slot = first[place[of]] + nth
            number[slot], weight[slot] = piece, log_weight
            after = left[of] - length
            to[slot] = np.where(after > 0, base[after] + row[of], 0)
        rest = np.zeros(n_places)
        for a, b in zip(base[1:-1].tolist(), base[2:].tolist(), strict=True):
            here = slice(first[a], first[b])
            rest[a:b] = np.logaddexp.reduceat(weight[here] + rest[to[here]], first[a:b] - first[a])
        of = np.repeat(np.arange(n_places), count)
        log_prob = weight + rest[to] - rest[of]
        share = np.exp(log_prob)
        # Subtracting a large share would lose the digits of a small rest.
        large = share > 0.5
        small = np.add.reduceat(np.where(large, 0.0, share), first[1:-1])
        with np.errstate(divide="ignore"):
            others = np.log(np.where(large, small[of - 1], 1.0 - share))
        running = np.cumsum(share)
        upto = of + np.minimum(running - (running - share)[first[of]], 1.0)
        upto[first[2:] - 1] = np.arange(2, n_places + 1)

        # The second and later bytes of characters spelt in bytes have places of their own.
        spelt, more = found[0][0], []
        for slot, letters in zip(first[place[spelt]].tolist(), data, strict=True):
            after = int(to[slot])
            for i, value in enumerate(letters[1:], 1):
                if i == 1:
                    to[slot] = n_places + len(more)
                more.append((self.byte[value], n_places + len(more) + 1 if i < len(letters) - 1 else after))
        extra = np.arange(n_places, n_places + len(more))
        table = Lattices(
            np.append(number, [m[0] for m in more]).astype(np.int32),
            np.append(log_prob, np.zeros(len(more))),
            np.append(others, np.full(len(more), -np.inf)),
            np.append(of, extra),
            np.append(to, np.array([m[1] for m in more], np.int64)),
            np.append(upto, extra + 1.0),
            np.append(first, n + 1 + np.arange(len(more))),
        )
        return table, base[sizes] + rank


class Segmenter:
    """Samples segmentations with the pieces of a SentencePiece model file.

    The file ranks its pieces; a piece of rank r has the weight
    ``(r + 1) ** -sharpness``, after Zipf's law.  Characters without a piece
    are spelt in bytes, as the model itself does.
    """

    def __init__(self, path: str, sharpness: float = 1.0) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        m = self.model
        usable = [i for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        usable.sort(key=lambda i: -m.get_score(i))
        pieces = {m.id_to_piece(i): (i, -sharpness * math.log(rank + 2)) for rank, i in enumerate(usable)}
        self.vocabulary = Vocabulary(pieces, [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)], -sharpness * math.log(len(usable) + 2))
        # Where no piece runs on into the next word, each word has a lattice of its own.
        self.apart = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)

    def _words(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The distinct words of all texts, each with the spaces before it; the words in order by number; and each text's first."""
        # Every text begins with a space.
        data, begin = text_bytes(pa.array([(" " + text.replace(SPACE, " ")).encode("utf-8", "replace") for text in texts], pa.large_binary()))
        starts = begin[:-1]
        if self.apart:
            space = data == 32
            fresh = space.copy()
            fresh[1:] &= ~space[:-1]
            fresh[starts] = True
            starts = np.flatnonzero(fresh)
        bounds = np.append(starts, len(data))
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        return pc.replace_substring(words.dictionary, " ", SPACE), words.indices.to_numpy(), np.searchsorted(starts, begin)

    def sample_all(self, texts: Sequence[str], k: int, keys: Sequence[str]) -> list[Sample]:
        """The first, second, ... segmentations of texts that aren't empty, up to ``k`` each.

        A text's own key fixes its noise, whatever texts are searched with it.
        """
        distinct, number, first_word = self._words(texts)
        table, places = self.vocabulary.lattices(distinct)
        start = places[number]
        n, n_words = len(texts), len(start)
        begin, last = first_word[:-1], first_word[1:]
        seeds = mix(np.array([zlib.crc32(key.encode()) for key in keys], np.uint64) + _STEP)
        word_seeds = mix(np.repeat(seeds, last - begin) + (np.arange(n_words) - np.repeat(begin, last - begin)).astype(np.uint64))

        # Sets of segmentations: the largest value; where the path starts that they share pieces with, and where
        # they leave it; the shared pieces' log probability; and the pieces that may not come next.
        size = k * (k + 1) // 2
        value, base = np.full((n, size), -np.inf), np.zeros((n, size))
        origin, leaves, barred = np.zeros((n, size), np.int64), np.zeros((n, size), np.int64), np.full((n, size, k), -1)
        steps = np.arange(k + 1, dtype=np.uint64) * _STEP
        drawn, ends, used, found = np.zeros(0, np.int64), np.zeros(1, np.int64), 0, []
        for nth in range(k):
            noise = mix(seeds + steps[nth + 1])
            if nth == 0:
                live, bound, upto, shared = np.arange(n), _gumbel(noise), np.zeros(n), np.zeros(n, np.int64)
                path, taken = table.walk(start, mix(word_seeds))
                length, rest = np.add.reduceat(taken, begin), None
            else:
                best = value.argmax(axis=1)
                live = np.flatnonzero(value[np.arange(n), best] > -np.inf)
                if not len(live):
                    break
                chosen = live, best[live]
                bound, upto, source, at, bars = value[chosen], base[chosen], origin[chosen], leaves[chosen], barred[chosen]
                value[chosen] = -np.inf
                piece, rest = self._other_piece(table, table.place[drawn[at]], bars, noise[live])
                # The word in which the path is left, as counted over all paths, and in the texts.
                left = np.searchsorted(ends, at, "right") - 1
                word = left % n_words
                onward = _ranges(word, last[live])
                places, sizes = start[onward], last[live] - word
                places[np.cumsum(sizes) - sizes] = table.to[piece]
                tail, more = table.walk(places, mix(word_seeds[onward] + steps[nth]))
                taken = np.zeros(n_words, np.int64)
                taken[onward] = more
                n_tail = np.add.reduceat(more, np.cumsum(sizes) - sizes)
                taken[word] += at - ends[left] + 1
                same = _ranges(left - (word - begin[live]), left)
                taken[_ranges(begin[live], word)] = ends[same + 1] - ends[same]
                shared = at - source
                length = shared + 1 + n_tail
                first = np.cumsum(length) - length
                path = np.empty(int(length.sum()), np.int64)
                path[_ranges(first, first + shared)] = drawn[_ranges(source, at)]
                path[first + shared] = piece
                path[_ranges(first + shared + 1, first + length)] = tail
            first = np.cumsum(length) - length
            log_prob = np.add.reduceat(table.log_prob[path], first)
            found.append((live, table.id[path], np.append(first, len(path)), log_prob))

            # Split what is left of the set by the first piece that differs from the path.
            many = k - nth
            score, place, before = self._best_splits(table, path, first + shared, length - shared, upto, rest, noise[live], many)
            to = live[:, None], np.arange(used, used + many)
            value[to] = -np.logaddexp(-bound[:, None], -score)
            base[to], origin[to] = before, (first + len(drawn))[:, None]
            leaves[to] = (first + shared + len(drawn))[:, None] + place
            barred[(*to, 0)] = path[np.minimum((first + shared)[:, None] + place, len(path) - 1)]
            if nth:
                row, column = np.nonzero(place == 0)
                barred[live[row], used + column, 1:] = bars[row, : k - 1]
            ends = np.concatenate([ends, len(drawn) + np.cumsum(taken)])
            drawn, used = np.concatenate([drawn, path]), used + many
        threshold = value.max(axis=1)
        return [Sample(live, ids, first, p, -np.expm1(-np.exp(np.minimum(p - threshold[live], 50.0)))) for live, ids, first, p in found]

    def _other_piece(self, table: Lattices, places: np.ndarray, barred: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a piece at each place, none of the barred ones, and the log probability of those then left."""
        first, end = table.first[places], table.first[places + 1]
        pieces, row = _ranges(first, end), np.repeat(np.arange(len(places)), end - first)
        begin = np.cumsum(end - first) - (end - first)
        log_prob = np.where((pieces[:, None] == barred[row]).any(axis=1), -np.inf, table.log_prob[pieces])
        noisy = log_prob + _gumbel(mix(seeds[row] + np.uint64(1)) + pieces.astype(np.uint64) - first[row].astype(np.uint64))
        hits = np.flatnonzero(noisy == np.maximum.reduceat(noisy, begin)[row])
        taken = hits[np.searchsorted(row[hits], np.arange(len(places)))]
        log_prob[taken] = -np.inf
        with np.errstate(divide="ignore"):
            return pieces[taken], np.log(np.add.reduceat(np.exp(log_prob), begin))

    def _best_splits(self, table: Lattices, path: np.ndarray, at: np.ndarray, length: np.ndarray, upto: np.ndarray, rest: np.ndarray | None, seeds: np.ndarray, many: int, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the sets that leave each path at one of its pieces from ``at`` on, the ``many`` with the largest noisy values.

        Returns the values, the places (from ``at``) and the log probability of the pieces before.  Sets far down a
        path are so unlikely that no noise can lift them; a path is looked through further where that isn't certain.
        """
        window = max(window, many)
        step = np.arange(window)
        inside = step < length[:, None]
        piece = path[np.minimum(at[:, None] + step, len(path) - 1)]
        passed = np.cumsum(np.where(inside, table.log_prob[piece], 0.0), axis=1) + upto[:, None]
        before = np.concatenate([upto[:, None], passed[:, :-1]], axis=1)
        others = table.others[piece]
        if rest is not None:
            others[:, 0] = rest
        noisy = np.where(inside, before + others + _gumbel(mix(seeds + np.uint64(2))[:, None] + step.astype(np.uint64)), -np.inf)
        place = np.argpartition(-noisy, many - 1, axis=1)[:, :many]
        place = np.take_along_axis(place, np.argsort(-np.take_along_axis(noisy, place, axis=1), axis=1), axis=1)
        out = [np.take_along_axis(x, place, axis=1) for x in (noisy, before)]
        far = np.flatnonzero((length > window) & (passed[:, -1] + MOST_NOISE > out[0][:, -1]))
        if len(far):
            out[0][far], place[far], out[1][far] = self._best_splits(table, path, at[far], length[far], upto[far], None if rest is None else rest[far], seeds[far], many, min(8 * window, int(length[far].max())))
        return out[0], place, out[1]

    def sample(self, text: str | None, k: int, key: str) -> list[tuple[list[int], float, float]]:
        """Up to ``k`` distinct segmentations as (ids, log probability, probability of being among them).

        The likeliest under the noise comes first.  ``key`` fixes the noise.
        Fewer are returned where the text has no more; each is then certain
        to be among them.  An empty or null text has the empty one only.
        """
        if not text:
            return [([], 0.0, 1.0)]
        return [(s.ids.tolist(), float(s.log_prob[0]), float(s.inclusion[0])) for s in self.sample_all([text], k, [key])]

    def decode(self, ids: Sequence[int]) -> str:
        """The text that any of its segmentations spells."""
        return self.model.decode(list(ids))


@lru_cache(maxsize=2)
def segmenter(path: str, sharpness: float) -> Segmenter:
    """The worker's segmenter for a model file, kept from task to task."""
    return Segmenter(path, sharpness)


def sample_segmentations(rows: DataFrame, model: str, k: int = 4, sharpness: float = 1.0, key_cols: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """Sample ``k`` segmentations of every text: key columns, sample (from 0), ids, log_prob and inclusion.

    The columns of ``key_cols`` seed the noise, so a row's samples do not
    depend on where or how often it is processed; repeated rows get the same
    ones.  Null keys are keys like others.  An empty or null text has one
    sample without ids.  Other columns are ignored.
    """
    ship_package(rows.sparkSession)
    seed = F.to_json(F.struct(*key_cols), {"ignoreNullFields": "false"})
    chosen = rows.select(F.struct(*key_cols).alias("key"), seed.alias("seed"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    names = ["key", "sample", "ids", "log_prob", "inclusion"]

    def batch_of(keys: pa.Array, nth: int, found: Sample) -> pa.RecordBatch:
        ids = pa.ListArray.from_arrays(pa.array(found.first, pa.int32()), pa.array(found.ids, pa.int32()))
        columns = [keys.take(pa.array(found.texts)), pa.array(np.full(len(found.texts), nth, np.int32)), ids, pa.array(found.log_prob), pa.array(found.inclusion)]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = segmenter(model, sharpness)
        for batch in batches:
            for part in slices(batch, "text", TOGETHER):
                texts, seeds = part.column("text").to_pylist(), part.column("seed").to_pylist()
                full = np.array([i for i, text in enumerate(texts) if text], np.int64)
                empty = np.array([i for i, text in enumerate(texts) if not text], np.int64)
                if len(empty):
                    yield batch_of(part.column("key"), 0, Sample(empty, np.zeros(0, np.int32), np.zeros(len(empty) + 1, np.int64), np.zeros(len(empty)), np.ones(len(empty))))
                if len(full):
                    for nth, found in enumerate(own.sample_all([texts[i] for i in full], k, [seeds[i] for i in full])):
                        yield batch_of(part.column("key"), nth, found._replace(texts=full[found.texts]))

    schema = chosen.select("key", F.lit(0).alias("sample"), F.array(F.lit(0)).alias("ids"), F.lit(0.0).alias("log_prob"), F.lit(0.0).alias("inclusion")).schema
    return chosen.mapInArrow(sample, schema).select("key.*", "sample", "ids", "log_prob", "inclusion")
