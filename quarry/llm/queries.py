"""The operators of this package applied to a folder of tables.

Every function takes (spark, folder) and returns one row per document,
vector or piece.  Tokenizer files are found through the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.collocations import mine_collocations
from quarry.llm.host_rules import MEASURES, apply_host_rules, split_words
from quarry.llm.katz import score_texts
from quarry.llm.language import identify_languages, learn_dictionaries
from quarry.llm.merkle import fold_proof, merkle_proofs, proof_digest, row_digest
from quarry.llm.mixing import mix_sources
from quarry.llm.near_duplicates import find_near_duplicates
from quarry.llm.packing import pack_documents
from quarry.llm.quality import score_quality
from quarry.llm.repeated_spans import remove_repeated_spans
from quarry.llm.segmentations import sample_segmentations
from quarry.llm.token_files import checksum_token_files, write_token_files
from quarry.llm.vectors import find_near_vectors
from quarry.session import scratch_path
from quarry.sources.tables import read_table

END_OF_TEXT = 2


def word_tokenizer() -> str:
    """Path of the lower-case word tokenizer."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_file_digest(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to binary files and summarise what reads back.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32.
    """
    manifest = write_token_files(read_table(spark, root, "documents"), scratch_path(spark, "token-files"), word_tokenizer(), END_OF_TEXT)
    return checksum_token_files(manifest)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All documents in windows of 4096 tokens, one row per piece, without the ids."""
    return pack_documents(read_table(spark, root, "documents"), word_tokenizer(), END_OF_TEXT, 4096, with_ids=False)


def _fold(folds: int):
    """A document's fold, from the CRC-32 of its id's text."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from three of four folds.

    The best language is returned however narrow its margin; ``accepted``
    tells whether the margin suffices.
    """
    docs = read_table(spark, root, "documents")
    found = identify_languages(docs, learn_dictionaries(docs.filter(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def host_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule measures and verdict of every document, judged with its host."""
    found = apply_host_rules(read_table(spark, root, "documents"))
    return found.select("doc_id", *MEASURES, "base_failed", "kept", "soft_failed", "failure_rate", "poor_host")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four of five folds."""
    labels = read_table(spark, root, "labels").filter(_fold(5) != 0)
    scored = score_quality(read_table(spark, root, "documents"), labels)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_spans_digest(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many repeated passages take away, and a digest of the rest."""
    found = remove_repeated_spans(read_table(spark, root, "documents"))
    kept = F.array_join(split_words(F.col("text")), " ")
    return found.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, learnt from nine of ten folds."""
    found = score_texts(read_table(spark, root, "documents"), _fold(10) != 0)
    return found.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by links of at least 85 percent shared shingles."""
    return find_near_duplicates(read_table(spark, root, "documents"), percent=85)


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings grouped by links of cosine 0.95 or more."""
    return find_near_vectors(read_table(spark, root, "embeddings"))


def sampled_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Four random segmentations of every document and conversation turn, to vary what training sees.

    A document's rows have its doc_id, a turn's rows its conv_id and turn.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = sample_segmentations(read_table(spark, root, "documents"), model)
    turns = sample_segmentations(read_table(spark, root, "conversations"), model, key_cols=("conv_id", "turn"))
    both = documents.unionByName(turns, allowMissingColumns=True)
    return both.select("doc_id", "conv_id", "turn", "sample", "ids", "log_prob", "inclusion")


MANIFEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle digests and proofs of all documents, and whether each stands up to a check.

    To show that the proofs find changes, a third of the documents, chosen by
    the CRC-32 of their ids, are checked with their text in lower case.
    """
    lower = F.translate("text", LETTERS, LETTERS.lower())
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    seen = row_digest([F.when(changed, lower).otherwise(F.col("text")) if c == "text" else F.col(c) for c in MANIFEST_COLUMNS])
    proofs = merkle_proofs(read_table(spark, root, "documents").withColumn("seen", seen), MANIFEST_COLUMNS, keep=("seen",))
    folded = proofs.withColumn("folded_root", fold_proof(F.col("seen"), F.col("path")))
    return folded.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, and what its source was due."""
    pieces = mix_sources(read_table(spark, root, "documents"))
    return pieces.groupBy("row", "doc_id", "size", "source_size", "target").agg(F.sum("length").alias("taken")).drop("row")


def language_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return mine_collocations(read_table(spark, root, "documents"))
