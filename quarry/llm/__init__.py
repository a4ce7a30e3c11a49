"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or vectors) and
takes and returns DataFrames:

* :mod:`~quarry.llm.language`: language identification by compression.
* :mod:`~quarry.llm.host_rules`: quality rules judged per document and host.
* :mod:`~quarry.llm.near_duplicates`: near-duplicate documents by MinHash.
* :mod:`~quarry.llm.repeated_spans`: passages that repeat across a corpus.
* :mod:`~quarry.llm.packing`: documents packed into training windows.
* :mod:`~quarry.llm.token_files`: token ids in word-aligned binary files.
* :mod:`~quarry.llm.katz`: n-gram language-model scores.
* :mod:`~quarry.llm.vectors`: near-duplicate embeddings.
* :mod:`~quarry.llm.segmentations`: sampled subword segmentations.
* :mod:`~quarry.llm.quality`: a quality classifier over text statistics.
* :mod:`~quarry.llm.mixing`: sources mixed to target weights.
* :mod:`~quarry.llm.collocations`: phrases that occur more often than by chance.
* :mod:`~quarry.llm.merkle`: digests and proofs for the rows of a table.

:mod:`~quarry.llm.queries` applies them to a folder of tables.
"""
