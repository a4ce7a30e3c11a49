"""Token ids of whole texts, encoding each distinct part of a word once.

For a tokenizer that drops white space and never joins characters across it
(as ``word_bpe_49k.json``), a text's ids are its words' ids end to end, and a
word's are those of its runs of letters and punctuation.  Texts repeat these
far more often than they bring new ones, so each worker keeps the ids of
those it has met, up to a fixed number of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from quarry.llm.words import slices

END = None
PARTS_KEPT = 400_000
SLICE_CHARS = 1 << 19
# Letters of ASCII and Latin-1, digits one by one, and runs of ASCII
# punctuation are encoded apart from each other.  Words with apostrophes
# (contractions), special tokens or any other character are encoded whole.
_PART = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[!-&(-/:-@\[-`{-~]+")
_ODD = re.compile(r"[^ !-&(-~À-ÖØ-öø-ÿ]|<\|")


class _Numbers(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __init__(self) -> None:
        self.new: list = []

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number

    def take_new(self) -> list:
        new, self.new = self.new, []
        return new


class _Ragged:
    """Arrays of ids by number."""

    def __init__(self) -> None:
        self.flat, self.starts, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def append(self, flat: np.ndarray, sizes: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat, flat.astype(np.uint32)])

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.sizes[numbers]
        shift = self.starts[numbers] - (np.cumsum(sizes) - sizes)
        return self.flat[np.repeat(shift, sizes) + np.arange(sizes.sum())], sizes


class WordEncoder:
    """Encodes texts with a white-space-dropping tokenizer; see the module text."""

    def __init__(self, path: str, end_id: int) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.ids = _Numbers(), _Ragged()

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _learn(self, new: list) -> None:
        """Encode parts met for the first time, the plain ones many at a time."""
        plain = np.fromiter((part is not END and _PART.fullmatch(part) is not None for part in new), bool, len(new))
        both, some = _Ragged(), [part for part, p in zip(new, plain, strict=True) if p]
        if some:
            ids, _ = self._encode_each([" ".join(some)])
            both.append(ids, np.diff(np.flatnonzero(self.closes[ids]) + 1, prepend=0))
        for part, p in zip(new, plain, strict=True):
            if not p:
                ids = [self.end_id] if part is END else self.tokenizer.encode(part, add_special_tokens=False).ids
                both.append(np.array(ids, np.uint32), np.array([len(ids)]))
        place = np.where(plain, np.cumsum(plain) - 1, plain.sum() + np.cumsum(~plain) - 1)
        self.ids.append(*both.take(place))

    def _encode_parts(self, parts: list) -> tuple[np.ndarray, np.ndarray]:
        if len(self.numbers) > PARTS_KEPT:
            self._forget()
        numbers = np.fromiter(map(self.numbers.__getitem__, parts), np.int64, len(parts))
        if self.numbers.new:
            self._learn(self.numbers.take_new())
        return self.ids.take(numbers)

    @staticmethod
    def _split(text: str) -> list[str]:
        if not _ODD.search(text):
            return _PART.findall(text.lower())
        return [part for word in text.split(" ") for part in ([word] if _ODD.search(word) else _PART.findall(word.lower()))]

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text, in order, with the end id after each; null is empty."""
        parts, owners, held = [], [], 0
        pending: list[np.ndarray] = []

        def flush() -> Iterator[np.ndarray]:
            ids, sizes = self._encode_parts(parts)
            upto = np.concatenate([[0], np.cumsum(sizes)])
            at = 0
            for count, done in owners:
                pending.append(ids[upto[at] : upto[at + count]])
                at += count
                if done:
                    yield pending[0] if len(pending) == 1 else np.concatenate(pending)
                    pending.clear()
            parts.clear()
            owners.clear()

        for text in texts:
            text, at = (text or "").replace("\n", " "), 0
            while True:
                to = text.find(" ", at + SLICE_CHARS) if len(text) - at > SLICE_CHARS else -1
                some = self._split(text[at:to] if to >= 0 else text[at:])
                if to < 0:
                    some.append(END)
                parts += some
                owners.append((len(some), to < 0))
                held += (to if to >= 0 else len(text)) - at
                if held >= SLICE_CHARS:
                    yield from flush()
                    held = 0
                if to < 0:
                    break
                at = to + 1
        if owners:
            yield from flush()

    def encode_batch(self, batch: pa.RecordBatch) -> Iterator[tuple[int | None, np.ndarray]]:
        """Each row's ``id`` and the ids of its ``text``; only a part of the batch is held as Python strings at a time."""
        for part in slices(batch, "text", SLICE_CHARS):
            yield from zip(part.column("id").to_pylist(), self.encode(part.column("text").to_pylist()), strict=True)


@lru_cache(maxsize=2)
def word_encoder(path: str, end_id: int) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    return WordEncoder(path, end_id)
