"""The manifest, the source mix and the phrase counts against plain Python on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import re
import sys
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

# Columns named like the operators' own must not disturb them.
DOCS = "doc_id LONG, text STRING, lang STRING, source STRING, size STRING, tree STRING, digest STRING, a STRING"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts of few words, so that phrases repeat; repeated rows, null ids, and odd texts."""
    random = np.random.default_rng(4)
    texts = ["".join(random.choice(["red ", "Red ", "fox ", "ran\t", "off. ", "on, ", "far\n", "é ", "a;b "], 60)) for _ in range(590)]
    texts += [None, "", " \t\n", ".,;", "fox " * 20_000, "\x0b\x0c", "x" * 5000]
    names = ["hot", "hot", "hot", "b", "", None, "tiny"]
    rows = [(i, t, ["en", "en", "fr", None, ""][i % 5] if i < 570 else f"lang{i % 11}", names[i % 7] if i % 50 else "rare") for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (None, None, None, None), (None, "fox ran", None, None), (5, "other text", "en", "b")]
    return spark.createDataFrame([(*r, "clash", "clash", "clash", "clash") for r in rows], DOCS)


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][i : i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def siblings(tree: list[list[str]], at: int) -> list[tuple[str, str]]:
    found = []
    for level in tree[:-1]:
        first = at - at % 8
        found.append(("".join(level[first:at]), "".join(level[at + 1 : first + 8])))
        at //= 8
    return found


@pytest.mark.parametrize("digits", [1, 3])
def test_proofs_equal_a_plain_tree(docs, monkeypatch, digits):
    from quarry.llm import merkle

    monkeypatch.setattr(merkle, "DIGITS", digits)
    monkeypatch.setattr(merkle, "BLOCK", 8**digits)
    leaf = lambda r: sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.lang, r.text)))
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.lang].append((r.doc_id is not None, r.doc_id or 0, leaf(r)))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = [levels([x[2] for x in sorted(groups[n])]) for n in names]
    top, want = levels([t[-1][0] for t in trees]), Counter()
    for k, (name, tree) in enumerate(zip(names, trees, strict=True)):
        for i, (known, doc_id, own) in enumerate(sorted(groups[name])):
            want[doc_id if known else None, own, tuple(siblings(tree, i) + siblings(top, k)), tree[-1][0], top[-1][0]] += 1
    found = merkle.merkle_proofs(docs, ["doc_id", "lang", "text"], keep=("source",))
    folded = found.withColumn("folded", merkle.fold_proof(F.col("leaf"), F.col("path"))).withColumn("bad", merkle.fold_proof(F.lit("0"), F.col("path"))).collect()
    assert Counter((r.doc_id, r.leaf, tuple(map(tuple, r.path)), r.subroot, r.root) for r in folded) == want
    assert all(r.folded == r.root != r.bad for r in folded)


def test_a_single_row_is_its_own_root_and_an_empty_table_has_none(docs):
    from quarry.llm.merkle import merkle_proofs

    (row,) = merkle_proofs(docs.filter("doc_id = 7"), ["text"]).collect()
    assert row.leaf == row.subroot == row.root and row.path == []
    assert merkle_proofs(docs.limit(0), ["text"]).count() == 0


@pytest.mark.parametrize("block", [3, 1024])
def test_sources_get_their_targets_and_blocks_tile_the_streams(docs, block):
    from quarry.llm.mixing import mix_sources

    pieces = mix_sources(docs, block=block).collect()
    rows = {p.row: p for p in pieces}
    words = lambda t: len(re.findall("[^\x20\x09-\x0d]+", t or ""))
    assert Counter((r.doc_id, r.source, words(r.text)) for r in docs.collect()) == Counter((p.doc_id, p.source, p.size) for p in rows.values())
    size, taken, by_row = Counter(), Counter(), Counter()
    for p in rows.values():
        size[p.source] += p.size
    for p in pieces:
        taken[p.source] += p.length
        by_row[p.row] += p.length
        assert 0 <= (p.start or 0) and (p.start or 0) + p.length <= p.size
    assert all(by_row[k] <= 3 * p.size for k, p in rows.items())
    for p in rows.values():
        assert p.source_size == size[p.source] and p.target <= 3 * size[p.source]
        assert abs(taken[p.source] - p.target) <= 1
    assert abs(sum({p.source: p.target for p in pieces}.values()) - sum(size.values())) < 1e-6 * sum(size.values())
    # Sources below three times their size share by weight: 5, 2, 1, 5 and so on in the order of their names.
    names = sorted(size, key=lambda s: (s is None, s or ""))
    level = {round(p.target / (5, 2, 1)[names.index(p.source) % 3], 6) for p in rows.values() if p.target < 3 * size[p.source]}
    assert len(level) == 1
    # A slot's pieces follow each other without gaps.
    slots = defaultdict(list)
    for p in pieces:
        if p.slot is not None:
            slots[p.slot, p.source].append((p.place, p.length))
    for found in slots.values():
        at = 0
        for place, length in sorted(found):
            assert place == at
            at += length
    key = lambda p: (p.doc_id, p.slot, p.start, p.length)
    assert Counter(map(key, pieces)) == Counter(map(key, mix_sources(docs.repartition(3), block=block).collect()))


def test_any_stretch_of_the_schedule_holds_sources_in_proportion(spark):
    from quarry.llm.mixing import plan_sources, schedule_slots

    sources, bits = plan_sources(spark.createDataFrame([("a", 80_000), ("b", 80_000), ("c", 80_000)], "source STRING, source_size LONG"), block=100)
    slots = sorted((r.slot, r.source, r.block) for r in schedule_slots(sources, bits).collect())
    assert [s for s, _, _ in slots] == list(range(1 << bits))
    for at in range(0, len(slots) - 256, 100):
        share = Counter(s for _, s, _ in slots[at : at + 256])
        assert abs(share["a"] - 160) <= 4 and abs(share["c"] - 32) <= 4
    for name in "abc":
        assert [b for _, s, b in slots if s == name] == list(range(sum(s == name for _, s, _ in slots)))


def test_empty_sources_have_no_target(docs):
    from quarry.llm.mixing import mix_sources

    assert mix_sources(docs.limit(0)).count() == 0
    assert [(p.target, p.length, p.slot) for p in mix_sources(docs.filter("doc_id IN (590, 591)")).collect()] == [(0.0, 0, None)] * 2


def plain_phrases(rows) -> tuple[dict, Counter]:
    counts, sizes = defaultdict(Counter), Counter()
    for r in rows:
        lang, text = "und" if r.lang is None else r.lang, re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    return counts, sizes


def test_phrase_counts_are_exact_however_they_are_dealt(docs):
    from quarry.llm.collocations import count_phrases

    counts, _ = plain_phrases(docs.collect())
    want = {(lang, " ".join(p), len(p), a) for lang, found in counts.items() for p, a in found.items() if a >= 10}
    for options in ({}, {"part_bytes": 9000, "step_bits": 2}):
        assert {tuple(r) for r in count_phrases(docs, **options).collect()} == want
    assert len(want) > 100 and count_phrases(docs.limit(0)).count() == 0


def test_languages_get_parts_for_their_own_text_only():
    from quarry.llm.collocations import _parts, _read_slice

    # Made-up texts: much of one language, little of two others, one of them without a name.
    text = " ".join(f"w{i % 701} v{i % 397}" for i in range(3000))
    batch = pa.RecordBatch.from_pydict({"text": [text, "w1 w2", "w1 w2", ""], "lang": ["xa", "xb", "und", "xb"]})
    sent = pa.Table.from_batches(_read_slice(batch, 3, {"xa": 5}, 8))
    assert sorted(zip(sent["lang"].to_pylist(), sent["part"].to_pylist(), strict=True)) == [("und", 0), *[("xa", k) for k in range(5)], ("xb", 0)]
    hashes = np.random.default_rng(2).integers(0, 2**63, 5001).astype(np.uint64)
    phrases = np.arange(1, 5001, dtype=np.int32)[None, :]
    parts = _parts(phrases, hashes, 0, 4, 11)
    assert np.bincount(parts).min() > 350 and parts.max() == 10
    # Steps lead to the same parts.
    assert (_parts(phrases, hashes, 0, 3, 11) * 2 + _parts(phrases, hashes, 3, 1, 11) == parts).all()


def test_sorted_runs_of_phrases_are_counted_in_few_rounds():
    from quarry.llm.collocations import frequent_phrases

    phrases, calls = np.tile(np.arange(1, 3001, dtype=np.int32), 4)[None, :], Counter()
    sys.setprofile(lambda frame, event, arg: calls.update([frame.f_code.co_name] if event == "call" else []))
    pointers, totals = frequent_phrases(phrases, np.ones(12_000, np.int64), 4)
    sys.setprofile(None)
    assert sorted(phrases[0, pointers]) == list(range(1, 3001)) and set(totals) == {4}
    assert calls["keep"] < 300


def test_reading_phrases_takes_little_memory():
    """Working arrays stay small against the (made-up) text, since the tasks of an executor read at once."""
    from quarry.llm.collocations import _send, distinct_phrases, split_pieces

    rng = np.random.default_rng(3)
    words = np.array([f"w{i:05d}" for i in range(20_000)])
    texts = pa.array([" ".join(words[rng.integers(0, len(words), 1000)]) + ".\n" for _ in range(600)])
    tracemalloc.start()
    found, piece, _ = split_pieces(texts)
    split = tracemalloc.get_traced_memory()[1]
    phrases = distinct_phrases(found.indices.to_numpy(), piece, 3)
    tracemalloc.reset_peak()
    held = tracemalloc.get_traced_memory()[0]
    assert sum(1 for _ in _send("en", 0, found.dictionary, *phrases, 0, 3)) == 8
    sent = tracemalloc.get_traced_memory()[1] - held
    tracemalloc.stop()
    assert split < 12 * texts.nbytes and sent < 17 * texts.nbytes


def test_collocations_equal_a_plain_ranking(docs):
    from quarry.llm.collocations import mine_collocations

    counts, sizes = plain_phrases(docs.collect())
    want = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if a >= 10 and len(p) > 1}
        hidden = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * found[q]}
        scored = []
        for p, a in often.items():
            score, k = min((1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            if p not in hidden:
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        want += [(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:20])]
    assert sorted(map(tuple, mine_collocations(docs, top=20).collect())) == sorted(want)


def test_scores_of_very_large_counts_are_exact(spark):
    from quarry.llm.collocations import score_phrases

    a, left, right = 3_000_000_000_001, 7_000_000_000_003, 9_000_000_000_007
    rows = [("en", "x", 1, left), ("en", "y", 1, right), ("en", "x y", 2, a)]
    (found,) = score_phrases(spark.createDataFrame(rows, "lang STRING, phrase STRING, n_words INT, a LONG")).collect()
    assert found.score == 1_000_000 * a * a // (left * right)
