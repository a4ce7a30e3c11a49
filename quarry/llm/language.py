"""Language identification by compression.

Text compresses best with a dictionary of its own language.  Each language's
dictionary is raw text from a bounded sample of labelled documents, which
zstandard uses as if it preceded the text.  The language whose dictionary
gives the smallest output wins, letter case aside; where the runner-up is
nearly as small, the prediction is marked as not accepted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.shipping import ship_package

UNDETERMINED = "und"
LEVEL = 3
CHUNK_BYTES = 1 << 14
_LETTER = re.compile(r"[^\W\d_]")
PREDICTION = "id LONG, lang_pred STRING, score DOUBLE, accepted BOOLEAN"


def learn_dictionaries(labelled: DataFrame, documents: int = 400, excerpt: int = 1000, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """One raw-content dictionary per language.

    Each holds an excerpt of at most ``excerpt`` characters of about
    ``documents`` documents, chosen by a hash of their text; that bounds what
    reaches the driver, at any size of the corpus.  Rows without a language or
    text are ignored.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter("lang IS NOT NULL AND length(text) > 0")
    counts = rows.groupBy("lang").count()
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / F.lit(1 << 40)
    start = F.lit(1) + F.pmod(F.hash("text"), F.greatest(F.length("text") - excerpt, F.lit(1)))
    chosen = rows.join(F.broadcast(counts), "lang").filter(place < F.lit(documents) / F.col("count"))
    found: dict[str, list[str]] = {}
    for row in chosen.select("lang", F.substr("text", start, F.lit(excerpt)).alias("text")).distinct().sort("lang", "text").collect():
        found.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(texts).lower().encode() for lang, texts in found.items()}


class Classifier:
    """Compresses a text with every language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], min_margin: float) -> None:
        self.min_margin = min_margin
        self.compressors = {}
        for lang, content in sorted(dictionaries.items()):
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            self.compressors[lang] = zstandard.ZstdCompressor(dict_data=data, write_content_size=False)

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, margin (0: a tie; 1: the others need far more) and whether to accept it.

        Long texts are compressed in chunks, so that the dictionary counts for
        all of the text and not only where it starts.
        """
        if not text or not self.compressors or not _LETTER.search(text):
            return UNDETERMINED, 0.0, False
        data = text.lower().encode()
        chunks = [data[at : at + CHUNK_BYTES] for at in range(0, len(data), CHUNK_BYTES)]
        sizes = sorted((sum(len(c.compress(x)) for x in chunks), lang) for lang, c in self.compressors.items())
        margin = 1.0 if len(sizes) == 1 else 1 - sizes[0][0] / sizes[1][0]
        return sizes[0][1], margin, margin >= self.min_margin and margin > 0


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every text: (id, lang_pred, score, accepted), one row per input row.

    A null text, or one without a letter, is ``und`` with score 0 and not
    accepted; so is every text when there are no dictionaries.  ``score`` is
    the share of bytes that the best dictionary saves against the next one; it
    has to reach ``min_margin``, whatever the text's length.  Ties go to the
    language that sorts first and are never accepted.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(dictionaries)  # bounded by the sample

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(shared.value, min_margin)
        for batch in batches:
            found = [classifier.classify(text.as_py()) for text in batch.column("text")]
            lang, score, accepted = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())], names=["id", "lang_pred", "score", "accepted"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(predict, PREDICTION).withColumnRenamed("id", id_col)
