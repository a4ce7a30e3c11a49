"""Review text jobs: tokens, hashed terms, word counts, a sentiment classifier, tests.

The classifier is MLlib's pipeline (tokenizer, hashed term frequencies,
logistic regression).  Fitting is distributed; the model is persisted to the
shared checkpoint storage so a later job (or another cluster) scores with the
very same weights.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ml
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "review_texts")


def review_tokens(reviews: DataFrame) -> DataFrame:
    """Per review, its lower-cased text split at every single white-space character."""
    return reviews.select("review_id", ml.tokens("text").alias("tokens"))


REVIEW_TOKENS_SQL = r"""
SELECT review_id,
       CASE WHEN text IS NOT NULL
            THEN regexp_split_to_array(regexp_replace(lower(text), '[ \t\n\x0b\f\r]+$', ''), '[ \t\n\x0b\f\r]') END AS tokens
FROM review_texts
"""


def review_term_hashes(reviews: DataFrame, num_features: int = 1000) -> DataFrame:
    """Per review, hashed term counts in ``num_features`` buckets (one row per used bucket)."""
    return ml.term_counts(reviews, "review_id", "text", num_features)


def word_count(reviews: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Case-sensitive counts of tokens split at line breaks and single spaces.

    Tabs and punctuation stay inside tokens.  Empty tokens (from repeated
    spaces) are dropped unless ``keep_empty``, which keeps leading and inner
    empty tokens but not trailing ones, as ``String.split`` does.  The count
    is a partial aggregate, so frequent words are combined in every task
    before the shuffle.
    """
    lines = reviews.where(F.col("text").isNotNull()).select(F.explode(F.split("text", "\r\n|\n|\r")).alias("line"))
    if keep_empty:
        tokens = F.when(F.trim("line") == "", F.array()).otherwise(F.split(F.rtrim("line"), " "))
        return lines.select(F.explode(tokens).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    words = lines.select(F.explode(F.split("line", " ")).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


WORD_COUNT_SQL = """
WITH l AS (SELECT unnest(regexp_split_to_array(text, '\\r\\n|\\n|\\r')) AS line FROM review_texts WHERE text IS NOT NULL),
w AS (SELECT unnest(string_split(line, ' ')) AS word FROM l)
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word
"""


def labelled(reviews: DataFrame) -> DataFrame:
    """The reviews to learn from: those with a text and a label."""
    return reviews.where(F.col("label").isNotNull() & F.col("text").isNotNull())


def model_paths(reviews: DataFrame, name: str = "review-classifier") -> tuple[str, str]:
    """(fitted model path, unfitted pipeline path) in the shared checkpoint storage.

    The location is derived from the labelled reviews themselves, so a model is
    found again only for the rows that it was fitted on.
    """
    prints = F.xxhash64("review_id", "text", "label")
    n, low, high = labelled(reviews).agg(F.count(F.lit(1)), F.sum(F.shiftrightunsigned(prints, 32)), F.sum(prints.bitwiseAND(F.lit(0xFFFFFFFF)))).first()
    base = f"{checkpoint_root(reviews.sparkSession).rstrip('/')}/models/{name}-{n}-{low or 0:x}-{high or 0:x}"
    return f"{base}/model", f"{base}/pipeline"


def train_text_classifier(reviews: DataFrame, model_path: str, pipeline_path: str) -> DataFrame:
    """Fit on labelled reviews, persist, reload, and score the unlabelled ones."""
    ml.train_and_persist(labelled(reviews), "text", "label", model_path, pipeline_path)
    model = PipelineModel.load(model_path)
    unlabelled = reviews.where(F.col("label").isNull() & F.col("text").isNotNull())
    return ml.score(model, unlabelled, "review_id")


def score_reviews(reviews: DataFrame, model_path: str) -> DataFrame:
    """Score every review with text using the persisted model."""
    model = PipelineModel.load(model_path)
    return ml.score(model, reviews.where(F.col("text").isNotNull()), "review_id")


def review_chi_square(reviews: DataFrame) -> DataFrame:
    """Independence tests of the review label against rating and channel."""
    rows = reviews.where(F.col("label").isNotNull() & F.col("rating").isNotNull())
    return ml.chi_square_rows(rows, ["rating", "channel"], "label")


# -- jobs over a data set folder -------------------------------------------------------


def review_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    """Per review, its lower-cased text split at every single white-space character.

    Reads the tables of the data set folder ``root``; see :func:`review_tokens`.
    """
    return review_tokens(_reviews(spark, root))


def review_term_hashes_job(spark: SparkSession, root: str) -> DataFrame:
    """Per review, hashed term counts in ``num_features`` buckets (one row per used bucket).

    Reads the tables of the data set folder ``root``; see :func:`review_term_hashes`.
    """
    return review_term_hashes(_reviews(spark, root))


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Case-sensitive counts of tokens split at line breaks and single spaces.

    Reads the tables of the data set folder ``root``; see :func:`word_count`.
    """
    return word_count(_reviews(spark, root))


def train_text_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit on labelled reviews, persist, reload, and score the unlabelled ones.

    Reads the tables of the data set folder ``root``; see :func:`train_text_classifier`.
    """
    reviews = _reviews(spark, root)
    return train_text_classifier(reviews, *model_paths(reviews))


def score_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    """Scores with the classifier persisted for these reviews, training and saving it first when absent."""
    reviews = _reviews(spark, root)
    model_path, pipeline_path = model_paths(reviews)
    if not ml.is_saved(spark, model_path):
        ml.train_and_persist(labelled(reviews), "text", "label", model_path, pipeline_path)
    return score_reviews(reviews, model_path)


def review_chi_square_job(spark: SparkSession, root: str) -> DataFrame:
    """Independence tests of the review label against rating and channel.

    Reads the tables of the data set folder ``root``; see :func:`review_chi_square`.
    """
    return review_chi_square(_reviews(spark, root))


def line_feature_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    """Pearson and Spearman correlations of price, quantity and discount over complete order lines."""
    lines = read_table(spark, root, "order_lines").where(
        F.col("price").isNotNull() & F.col("quantity").isNotNull() & F.col("discount").isNotNull()
    )
    typed = lines.select(*[F.col(c).cast("double").alias(c) for c in ("price", "quantity", "discount")])
    return ml.correlation_rows(typed, ["price", "quantity", "discount"])


def index_order_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """Merchant codes indexed by frequency among app orders, applied to all orders (unseen codes dropped)."""
    orders = read_table(spark, root, "shop_orders")
    fit_on = orders.where((F.col("channel") == "app") & F.col("m_code").isNotNull())
    out = ml.frequency_index(fit_on, orders, "m_code", "m_code_index", "skip")
    return out.select("order_id", "m_code", "m_code_index")


def index_all_string_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Merchant code and channel of every order indexed by descending frequency."""
    orders = read_table(spark, root, "shop_orders")
    out = ml.index_columns(orders, ["m_code", "channel"], "keep")
    return out.select("order_id", "m_code_index", "channel_index")


INDEX_ORDER_CODES_SQL = """
WITH f AS (SELECT m_code, count(*) AS n FROM shop_orders WHERE channel = 'app' AND m_code IS NOT NULL GROUP BY m_code),
i AS (SELECT m_code, CAST(row_number() OVER (ORDER BY n DESC, m_code) - 1 AS DOUBLE) AS m_code_index FROM f)
SELECT o.order_id, o.m_code, i.m_code_index FROM shop_orders o JOIN i ON o.m_code = i.m_code
"""

INDEX_ALL_STRING_COLUMNS_SQL = """
WITH fm AS (SELECT m_code, CAST(row_number() OVER (ORDER BY count(*) DESC, m_code) - 1 AS DOUBLE) AS ix
            FROM shop_orders WHERE m_code IS NOT NULL GROUP BY m_code),
fc AS (SELECT channel, CAST(row_number() OVER (ORDER BY count(*) DESC, channel) - 1 AS DOUBLE) AS ix
       FROM shop_orders WHERE channel IS NOT NULL GROUP BY channel)
SELECT o.order_id, coalesce(fm.ix, (SELECT count(*) FROM fm)) AS m_code_index,
       coalesce(fc.ix, (SELECT count(*) FROM fc)) AS channel_index
FROM shop_orders o LEFT JOIN fm ON o.m_code = fm.m_code LEFT JOIN fc ON o.channel = fc.channel
"""
