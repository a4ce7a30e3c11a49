"""Corpus operators against brute force on small rows, odd ones included."""

from __future__ import annotations

import os
import re
import subprocess
import sys
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm.repeated_spans import _without

DOCS = "doc_id LONG, text STRING, lang STRING, source STRING, id STRING"
WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: a passage that three rows share, copies, near copies, and odd rows."""
    shared, base = prose(1, 40), prose(2, 120)
    texts = [prose(3, 60) + " " + shared, shared + "\n" + prose(4, 50), base, base, base + " more", None, "", " \t\n ", "one", prose(5, 9000), shared]
    rows = [(i, t, "en", None if i % 3 else "host", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "two words", None, "host", None)], DOCS)


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_simple8b_round_trip():
    from quarry.llm import simple8b

    random = np.random.default_rng(0)
    for values in (np.zeros(1000), np.zeros(0), random.integers(0, 50_000, 5000), np.array([2**63, 1, 2**60, 0, 2**59], np.uint64)):
        values = np.asarray(values, np.uint64)
        assert np.array_equal(simple8b.decode(*simple8b.encode(values), len(values)), values)


def test_token_files_and_packing_hold_every_id(docs, tmp_path):
    from tokenizers import Tokenizer

    from quarry.llm.packing import pack_documents
    from quarry.llm.token_files import read_token_files, write_token_files

    plain = Tokenizer.from_file(tokenizer())
    want = Counter((r.doc_id, tuple(plain.encode(r.text or "", add_special_tokens=False).ids + [2])) for r in docs.collect())
    read = read_token_files(write_token_files(docs, f"{tmp_path}/tokens", tokenizer(), 2)).collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in read) == want
    pieces = pack_documents(docs, tokenizer(), 2, 64).collect()
    assert sum(p.length for p in pieces) == sum(len(ids) * n for (_, ids), n in want.items())
    assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) for p in pieces)
    sizes = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sizes[p.sequence_id]
        sizes[p.sequence_id] += p.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in sizes.values())


def test_repeated_passages_go(docs):
    from quarry.llm.repeated_spans import remove_repeated_spans

    rows = docs.collect()
    windows = Counter(tuple(w[i : i + 35]) for r in rows for w in [(r.text or "").split()] for i in range(len(w) - 34))
    want = Counter()
    for r in rows:
        words, gone = (r.text or "").split(), set()
        for i in range(len(words) - 34):
            if windows[tuple(words[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        want[r.doc_id, tuple(w for i, w in enumerate(words) if i not in gone)] += 1
    assert Counter((r.doc_id, tuple(r.text.split())) for r in remove_repeated_spans(docs, keep=("id", "lang")).collect()) == want


def test_near_duplicates_keep_one(docs):
    from quarry.llm.near_duplicates import find_near_duplicates

    found = {r.doc_id: r for r in find_near_duplicates(docs).collect()}
    assert [found[i].component_id for i in range(9)] == [0, 1, 2, 2, 2, 5, 6, 7, 8]
    assert found[5].n_shingles == 0 and found[8].n_shingles == 1 and found[None].kept


def test_near_copies_meet_although_short_values_agree_in_an_earlier_band(spark):
    from quarry.llm.near_duplicates import find_near_duplicates

    rows = []
    for seed in (28, 225, 318):  # their MinHash values agree in the low bytes of a band that differs
        words = prose(seed, 120).split()
        rows += [(len(rows), " ".join(words)), (len(rows) + 1, " ".join("new" if i in (20, 90) else w for i, w in enumerate(words)))]
    found = find_near_duplicates(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()
    assert {r.doc_id: r.component_id for r in found} == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 4}


def test_copies_have_equal_fingerprints_wherever_they_stand():
    from quarry.llm.near_duplicates import _features

    texts = [prose(1, 40), prose(2, 300), prose(1, 40), prose(3, 900), prose(1, 40), prose(2, 300)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(6)), "text": texts})
    (found,) = _features(iter([batch]))
    prints = list(zip(found.column("print1").to_pylist(), found.column("print2").to_pylist(), strict=True))
    assert prints[0] == prints[2] == prints[4] and prints[1] == prints[5]
    assert len(set(prints)) == 3


def test_near_vectors_in_small_tiles(spark, monkeypatch):
    from quarry.llm import groups
    from quarry.llm.vectors import find_near_vectors

    monkeypatch.setattr(groups, "TILE", 4)
    random = np.random.default_rng(3)
    center = random.normal(size=16)
    vectors = [(center + random.normal(size=16) * 0.12).tolist() for _ in range(30)] + random.normal(size=(30, 16)).tolist()
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    x = np.array(vectors + vectors[:1])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.95).sum(axis=1) - 1
    rows = list(enumerate(vectors + vectors[:1] + odd))
    found = {r.vec_id: r.n_links for r in find_near_vectors(spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>")).collect()}
    got = np.array([found[i] for i in range(len(x))])
    assert (got <= links).all() and got.sum() >= 0.98 * links.sum()
    assert all(found[i] == 0 for i in range(len(x), len(rows)))


def test_samples_are_distinct_and_spell_the_text():
    from quarry.llm.segmentations import Segmenter

    own = Segmenter(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for text in ("some text", "a\nb  c é漢", ""):
        found = own.sample(text, 4, "key")
        assert {own.decode(ids) for ids, _, _ in found} == {text}
        assert len({tuple(ids) for ids, _, _ in found}) == len(found)
        assert found == own.sample(text, 4, "key")
    whole = own.sample("abc", 99, "key")
    assert abs(sum(np.exp(p) for _, p, _ in whole) - 1) < 1e-9
    # Over many keys, first samples follow the probabilities, and 1 / inclusion weights count every segmentation once.
    drawn = [own.sample("abc", 2, f"key {i}") for i in range(4000)]
    likeliest, p, _ = max(whole, key=lambda s: s[1])
    assert abs(np.mean([found[0][0] == likeliest for found in drawn]) - np.exp(p)) < 0.03
    assert abs(np.mean([sum(np.exp(p) / q for _, p, q in found) for found in drawn]) - 1) < 0.03


def test_symbol_junk_fails_on_any_host_and_borderline_texts_on_worse_ones(spark):
    from quarry.llm.host_rules import apply_host_rules

    # Made-up texts of 100 words of four characters; up to every third word is a run of symbols.
    text = lambda n: " ".join("####" if i % 3 == 0 and i < 3 * n else f"a{i:03d}" for i in range(100))
    good = [("good", text(0))] * 40 + [("good", text(30)), ("good", text(7))]
    bad = [("bad", text(0))] * 10 + [("bad", text(30))] * 30 + [("bad", text(7))]
    rows = [(i, *row) for i, row in enumerate(good + bad)]
    found = apply_host_rules(spark.createDataFrame(rows, "doc_id LONG, source STRING, text STRING")).collect()
    kept = {(rows[r.doc_id][1], r.n_symbols // 4): r.kept for r in found}
    assert kept == {("good", 0): True, ("good", 7): True, ("good", 30): False, ("bad", 0): True, ("bad", 7): False, ("bad", 30): False}


def test_pipeline_stages_judge_rows_and_keep_one_copy(spark):
    import corpus_pipeline

    # Made-up rows: copies under one id and without an id, and a poor text that shares its id with a good one.
    texts = [(7, prose(11, 80)), (7, prose(11, 80)), (None, prose(12, 80)), (None, prose(12, 80)), (8, prose(13, 80)), (8, "too short"), (None, "short too")]
    docs = spark.createDataFrame([(i, t, "host") for i, t in texts], "doc_id LONG, text STRING, source STRING")
    for stage in (corpus_pipeline.keep_good_quality, corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.drop_repeated_passages):
        docs = stage(spark, docs, "")
    assert Counter((r.doc_id, " ".join(r.text.split())) for r in docs.collect()) == Counter({texts[0]: 1, texts[2]: 1, texts[4]: 1})


def test_documents_and_turns_are_segmented(spark, tmp_path):
    from quarry.llm.queries import sampled_segmentations

    # Made-up texts and chat turns.
    spark.createDataFrame([(1, prose(1, 5000)), (2, None), (3, "some text")], "doc_id LONG, text STRING").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0, "hello there"), (1, 1, "hi")], "conv_id LONG, turn INT, text STRING").write.parquet(f"{tmp_path}/conversations.parquet")
    found = Counter((r.doc_id, r.conv_id, r.turn) for r in sampled_segmentations(spark, str(tmp_path)).collect())
    assert found.keys() == {(1, None, None), (2, None, None), (3, None, None), (None, 1, 0), (None, 1, 1)}
    assert found[1, None, None] == 4 and found[2, None, None] == 1


def test_every_row_gets_a_verdict_and_empty_tables_work(spark, docs):
    from pyspark.sql import functions as F

    from quarry.llm.host_rules import apply_host_rules
    from quarry.llm.katz import score_texts
    from quarry.llm.language import identify_languages, learn_dictionaries
    from quarry.llm.near_duplicates import find_near_duplicates
    from quarry.llm.quality import score_quality
    from quarry.llm.repeated_spans import remove_repeated_spans

    labels = spark.createDataFrame([(0, 1), (1, 0), (2, None), (None, 1)], "doc_id LONG, quality INT")
    for table in (docs, docs.limit(0)):
        n = table.count()
        assert apply_host_rules(table).count() == n
        assert score_texts(table, F.col("doc_id") > 1).filter("score <= 0").count() == n
        assert identify_languages(table, learn_dictionaries(table)).count() == n
        assert score_quality(table, labels).filter("score BETWEEN 0 AND 1").count() == n
        assert find_near_duplicates(table).count() == n
        assert remove_repeated_spans(table).count() == n


def test_hosts_with_one_document_are_not_judged_by_it(spark):
    from quarry.llm.host_rules import judge_hosts

    # Made-up verdicts: 15 percent of 1,000 single-document hosts fail, then one of ten large hosts often does.
    single = spark.createDataFrame([(f"h{i}", i % 20 < 3) for i in range(1000)], "host STRING, failed BOOLEAN")
    assert {round(r.failure_rate, 1) for r in judge_hosts(single).collect()} <= {0.1, 0.2}
    large = spark.createDataFrame([(f"h{i % 10}", i % 10 == 0 and i % 100 < 80 or i % 97 == 0) for i in range(5000)], "host STRING, failed BOOLEAN")
    assert {r.host for r in judge_hosts(large).collect() if r.poor_host} == {"h0"}


def test_measures_equal_plain_counts(spark, docs):
    import re

    from quarry.llm.host_rules import MEASURES, apply_host_rules

    def measures(text):
        words = re.findall("[^\x20\x09-\x0d]+", text)
        lines, seen, repeated = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)], Counter(), set()
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen.update(runs)
        for i, run in enumerate(runs):
            if seen[run] > 1:
                repeated.update(range(i, i + 8))
        return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    more = ["a b c d e f g h " * 4, "x\n" * 5 + "# | é漢\n\n", "one two three four five six seven eight " * 2 + "end"]
    rows = docs.select("doc_id", "text", "source").union(spark.createDataFrame([(100 + i, t, "host") for i, t in enumerate(more)], "doc_id LONG, text STRING, source STRING"))
    want = Counter((r.doc_id, *measures(r.text or "")) for r in rows.collect())
    assert Counter((r.doc_id, *(r[m] for m in MEASURES)) for r in apply_host_rules(rows).collect()) == want


def test_ties_between_languages_are_never_accepted(spark):
    from quarry.llm.language import identify_languages

    # Two languages learnt from one text can't be told apart, however short or long a document is.
    same = " ".join(WORDS).encode()
    texts = spark.createDataFrame([(0, "w1 w2"), (1, "w3 w4 " * 200)], "doc_id LONG, text STRING")
    assert not any(r.accepted for r in identify_languages(texts, {"xa": same, "xb": same}, min_margin=0.0).collect())


def test_vectors_meet_few_strangers_however_many_there_are_and_near_ones_still_meet():
    from quarry.llm.vectors import STRANGERS, _rounded, choose_hashing

    random = np.random.default_rng(5)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    for n in (2000, 8000):
        hashing = choose_hashing(n, 0.95)
        vectors = unit(random.normal(size=(n, 64)))
        codes = _rounded(vectors, hashing)
        table = np.unique(codes[:, 0], axis=0, return_counts=True)[1]
        assert (table * (table - 1)).sum() / n < 3 * STRANGERS
        aside = random.normal(size=vectors.shape)
        aside = unit(aside - (aside * vectors).sum(axis=1, keepdims=True) * vectors)
        near = 0.951 * vectors + np.sqrt(1 - 0.951**2) * aside
        assert (codes == _rounded(near, hashing)).all(axis=2).any(axis=1).mean() > 0.99


def test_links_of_many_groups_are_looked_up_together_and_counted_once():
    from quarry.llm.vectors import _compare, _hashed, choose_hashing

    hashing, random = choose_hashing(600, 0.95), np.random.default_rng(6)
    own = [random.normal(size=(150, length)) for length in (16, 24)]
    vectors = [v.tolist() for x in own for v in (*x, *(x + random.normal(size=x.shape) * 0.01))]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("inf")] * 24]
    batch = pa.RecordBatch.from_pydict({"rep": range(605), "copies": [1] * 605, "vector": vectors + odd})
    hashed = pa.Table.from_batches(_hashed(hashing)(iter([batch])))
    assert sorted(hashed["rep"].to_pylist()) == list(range(600))
    keys = np.array(hashed["buckets"].to_pylist())
    order = np.argsort(keys, axis=None)
    row, band = np.divmod(order, hashing.tables)
    met = hashed.select(["rep", "copies", "unit"]).take(pa.array(row))
    for name, column in {"key": keys.ravel()[order], "band": band, "tile": np.zeros(len(row), np.int32), "within": np.ones(len(row), bool)}.items():
        met = met.append_column(name, pa.array(column))
    found = list(_compare(0.95, hashing)(iter(met.to_batches())))
    n_links = Counter()
    for batch in found:
        for a, b, n in zip(*(batch.column(c).to_pylist() for c in "abn"), strict=True):
            assert a % 150 == b % 150 and a // 300 == b // 300
            n_links[a] += n
    assert n_links == dict.fromkeys(range(600), 1)
    # One batch for each length of vector and one for the last group, not one for each group.
    assert len(found) <= 3


def test_texts_segmented_together_get_the_samples_of_their_own_keys():
    from quarry.llm.segmentations import Segmenter

    own = Segmenter(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    # Made-up texts: one piece, repeated, without spaces, spelt in bytes, longer than the first look at a path.
    texts = ["x", "same text", "same text", "a" * 700, "漢\u2603\U0001f9ff é", prose(3, 2000), " ", "\n"]
    keys = [f"key {i}" for i in range(len(texts))]
    alone = [own.sample(text, 4, key) for text, key in zip(texts, keys, strict=True)]
    together = [[] for _ in texts]
    for found in own.sample_all(texts, 4, keys):
        for text, a, b, log_prob, inclusion in zip(found.texts, found.first[:-1], found.first[1:], found.log_prob, found.inclusion, strict=True):
            together[text].append((found.ids[a:b].tolist(), float(log_prob), float(inclusion)))
    for text, one, many in zip(texts, alone, together, strict=True):
        assert [ids for ids, _, _ in one] == [ids for ids, _, _ in many]
        assert np.allclose([s[1:] for s in one], [s[1:] for s in many])
        assert {own.decode(ids) for ids, _, _ in one} == {text}
    assert alone[1] != alone[2]


def test_pipeline_stages_take_columns_named_like_their_own(spark):
    import corpus_pipeline

    # Made-up documents whose extra columns have the names of columns that the stages work with.
    names = ("dropped", "row", "kept", "component_id", "id", "accepted")
    rows = [(1, prose(1, 300), "a", *names), (2, prose(1, 300), "a", *names), (3, prose(2, 300), "b", *names), (4, "too short", "b", *names)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING, " + ", ".join(f"{n} STRING" for n in names))
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.keep_good_quality, corpus_pipeline.keep_one_of_near_duplicates):
        left = stage(spark, docs.withColumn("lang", corpus_pipeline.F.lit("en")), "")
        assert {"lang", *docs.columns} <= set(left.columns)
        found = {r.doc_id: r.dropped for r in left.collect()}
        assert set(found.values()) <= {"dropped"}
    assert found.keys() == {1, 3, 4}


def test_workers_give_back_the_memory_of_packing():
    # A process of its own, as a worker is; the words are made up for the test.
    script = """
import random, sys
import pyarrow as pa
from quarry.llm import packing, repeated_spans
from types import SimpleNamespace as Name

def held():
    return int(open("/proc/self/statm").read().split()[1]) * 4096 / 1e6

caught = []
frame = Name(sparkSession=None, select=lambda *c: frame, mapInArrow=lambda work, schema: caught.append(work))
packing.ship_package = lambda spark: None
packing.F = Name(col=lambda c: Name(cast=lambda t: Name(alias=lambda n: c), alias=lambda n: c))
packing.TaskContext = Name(get=lambda: Name(partitionId=lambda: 0))
packing.pack_documents(frame, sys.argv[1], 2)
rng = random.Random(3)
words = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(150_000)]
texts = pa.array([" ".join(rng.choices(words, k=400)) for _ in range(8_000)])
batch = pa.record_batch({"id": pa.array(range(8_000)), "text": texts})
before = held()
assert sum(found.num_rows for found in caught[0](iter([batch]))) >= 8_000
print(held() - before)
"""
    done = subprocess.run([sys.executable, "-c", script, tokenizer()], capture_output=True, text=True, check=True, cwd=Path(__file__).parents[2])
    assert float(done.stdout) < 60


def test_cutting_a_block_takes_few_bytes_for_each_of_its_texts():
    texts = pa.chunked_array([pa.array([prose(n, 4_000) for n in range(100)])])
    n_words = sum(len(text.split()) for text in texts.to_pylist())
    gone = np.arange(n_words) % 3 == 0
    tracemalloc.start()
    cut = _without(texts, gone)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    words = iter(gone.tolist())
    assert [text.split() for text in cut.to_pylist()] == [[w for w in text.split() if not next(words)] for text in texts.to_pylist()]
    assert most < 16 * texts.nbytes


def test_words_of_many_texts_are_found_with_few_calls():
    """Splitting texts into words takes no step of Python for each word; words keep the spaces before them."""
    from quarry.llm.segmentations import SPACE, Segmenter

    own = Segmenter(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["a  b a", " ", f"é{SPACE}b ", "𝄞\n\x00b a"]
    words, number, first = own._words(texts)
    split = [[words[int(i)].as_py() for i in number[a:b]] for a, b in zip(first[:-1], first[1:], strict=True)]
    assert split == [re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE)) for text in texts]
    assert len(words) == len({word for text in split for word in text})
    calls = Counter()
    for n in (1_000, 20_000):
        text = " ".join(f"w{i}" for i in range(n))
        sys.setprofile(lambda frame, event, arg, n=n: calls.update([n]))
        own._words([text])
        sys.setprofile(None)
    assert calls[20_000] < 2 * calls[1_000]
