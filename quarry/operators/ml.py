"""Statistics and machine learning with Spark MLlib, returned as plain rows.

``tokens`` reproduces MLlib's ``Tokenizer`` (lower-case, split at each single
white-space character) with built-in column functions, so it is NULL-safe.
Term buckets come from MLlib's ``HashingTF`` itself (standard 32-bit
MurmurHash3 x86 of the UTF-8 token, seed 42, non-negative modulo); Spark
SQL's ``hash`` differs from it for strings whose byte length is not a
multiple of four, so it is not used for this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer, Tokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import ChiSquareTest, Correlation
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.windows import group_row_number
from quarry.session import reliable_checkpoint
from quarry.sources.files import path_exists

# White-space characters a token boundary is made of: space, tab, line feed,
# vertical tab, form feed, carriage return.
_WS = "[ \\t\\n\\u000B\\f\\r]"


def tokens(text: Column | str) -> Column:
    """Lower-cased text split at every single white-space character.

    Adjacent white space gives empty tokens; trailing empty tokens are
    removed, so text of white space only has none; NULL text gives NULL.
    """
    t = F.lower(F.col(text) if isinstance(text, str) else text)
    trimmed = F.regexp_replace(t, _WS + "+\\z", "")
    return F.when((trimmed == "") & (t != ""), F.array().cast("array<string>")).otherwise(F.split(trimmed, _WS, -1))


def term_counts(df: DataFrame, id_col: str, text_col: str, num_features: int = 1000) -> DataFrame:
    """(id, bucket, tf): hashed term counts per document, one row per non-empty bucket.

    ``HashingTF`` builds each document's sparse count vector, whose entries are
    read as they are stored.  A document's counts never leave its row, so no
    shuffle is needed.
    """
    docs = df.where(F.col(text_col).isNotNull()).select(id_col, tokens(text_col).alias("_tokens"))
    hashed = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features).transform(docs)
    vector = F.unwrap_udt("_tf")
    return hashed.select(id_col, F.inline(F.arrays_zip(vector["indices"].alias("bucket"), vector["values"].alias("tf"))))


def text_classifier(text_col: str, label_col: str, num_features: int = 1000, max_iter: int = 10, reg: float = 0.001) -> Pipeline:
    """Unfitted pipeline: tokenizer, hashed term frequencies, logistic regression."""
    return Pipeline(
        stages=[
            Tokenizer(inputCol=text_col, outputCol="_words"),
            HashingTF(inputCol="_words", outputCol="_features", numFeatures=num_features),
            LogisticRegression(featuresCol="_features", labelCol=label_col, maxIter=max_iter, regParam=reg),
        ]
    )


def train_and_persist(train: DataFrame, text_col: str, label_col: str, model_path: str, pipeline_path: str) -> PipelineModel:
    """Fit the classifier and save both the fitted model and the pipeline (overwriting).

    A mark beside the model tells :func:`is_saved` that both are whole.
    """
    pipeline = text_classifier(text_col, label_col)
    model = pipeline.fit(train)
    pipeline.write().overwrite().save(pipeline_path)
    model.write().overwrite().save(model_path)
    train.sparkSession.range(1).write.mode("overwrite").parquet(f"{model_path}-saved")
    return model


def is_saved(spark: SparkSession, model_path: str) -> bool:
    """Whether a model was saved to its end; a save that was cut short doesn't count."""
    return path_exists(spark, f"{model_path}-saved/_SUCCESS")


def score(model: PipelineModel, df: DataFrame, id_col: str) -> DataFrame:
    """(id, probability of label 1.0, prediction) for every row."""
    out = model.transform(df)
    p1 = F.get(vector_to_array("probability"), 1)
    return out.select(id_col, p1.alias("probability"), F.when(p1 > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def average_ranks(df: DataFrame, col: str) -> DataFrame:
    """(value, rank): each distinct value of ``col`` with the mean ascending position of its rows.

    Rows are counted per value first, so a frequent value is a single row.  The
    counts before a value are those of earlier sorted partitions plus those
    earlier in its own, which leaves no step to a single task.
    """
    counts = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ordered = reliable_checkpoint(counts.orderBy("value").withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy(F.col("part").alias("of")).agg(F.sum("n").alias("rows")).select(
        "of", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")
    )
    upto = F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    placed = ordered.withColumn("upto", upto).join(F.broadcast(offsets), F.col("part") == F.col("of"))
    return placed.select("value", (F.col("before") + F.col("upto") - (F.col("n") - 1) / 2).alias("rank"))


def with_ranks(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``df`` with every feature replaced by its average rank."""
    for i, f in enumerate(features):
        ranks = average_ranks(df, f).select(F.col("value").alias(f"_value_{i}"), F.col("rank").alias(f"_rank_{i}"))
        df = df.join(ranks, F.col(f) == F.col(f"_value_{i}")).drop(f"_value_{i}")
    return df.select(*[F.col(f"_rank_{i}").alias(f) for i, f in enumerate(features)])


def correlation_rows(df: DataFrame, features: Sequence[str], methods: Sequence[str] = ("pearson", "spearman")) -> DataFrame:
    """(method, feature_i, feature_j, r) for every pair i < j and method.

    The matrices are computed by MLlib over the distributed rows; Spearman's is
    that of the rows' average ranks.  Only the small matrices reach the driver.
    """
    spark = df.sparkSession
    assembler = VectorAssembler(inputCols=list(features), outputCol="_v")
    rows = []
    for m in methods:
        data = with_ranks(df.select(*features), features) if m == "spearman" else df.select(*features)
        mat = Correlation.corr(assembler.transform(data), "_v", "pearson").first()[0].toArray()
        for i in range(len(features)):
            for j in range(i + 1, len(features)):
                rows.append((m, features[i], features[j], float(mat[i][j])))
    return spark.createDataFrame(rows, "method STRING, feature_i STRING, feature_j STRING, r DOUBLE")


def chi_square_rows(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """(feature, statistic, dof, p_value): Pearson's independence test per categorical feature.

    Text features are indexed first; every distinct value is a category.
    """
    spark = df.sparkSession
    cols = []
    data = df
    for f in features:
        if dict(df.dtypes)[f] == "string":
            data = StringIndexer(inputCol=f, outputCol=f"_{f}_idx", handleInvalid="keep").fit(data).transform(data)
            cols.append(f"_{f}_idx")
        else:
            data = data.withColumn(f"_{f}_num", F.col(f).cast("double"))
            cols.append(f"_{f}_num")
    vec = VectorAssembler(inputCols=cols, outputCol="_features").transform(data.withColumn(label, F.col(label).cast("double")))
    res = ChiSquareTest.test(vec, "_features", label, flatten=True).collect()
    rows = [(features[r["featureIndex"]], float(r["statistic"]), int(r["degreesOfFreedom"]), float(r["pValue"])) for r in res]
    return spark.createDataFrame(rows, "feature STRING, statistic DOUBLE, dof INT, p_value DOUBLE")


def frequency_dictionary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value, index) for every distinct non-NULL text of each column.

    The most frequent value of a column has index 0.0, the next 1.0, ties in
    alphabetical order.  All columns are counted in one pass and numbered from
    one range-partitioned sort; no list of values is collected anywhere.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).cast("string").alias("value")) for i, c in enumerate(cols)])
    counts = df.select(F.inline(cells)).where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    numbered = group_row_number(counts, ["column"], [F.col("n").desc(), F.col("value")], "place")
    return numbered.select("column", "value", (F.col("place") - 1).cast("double").alias("index"))


def apply_dictionary(df: DataFrame, dictionary: DataFrame, columns: dict[str, str], handle_invalid: str = "keep") -> DataFrame:
    """Adds the index of each column's value: ``columns`` names the new column of each.

    The columns are those that the dictionary was made of, in the same order.
    ``skip`` drops rows with a NULL or unknown value; ``keep`` gives them the
    number of values that the dictionary has for the column.
    """
    if handle_invalid not in ("keep", "skip"):
        raise ValueError("handle_invalid is keep or skip")
    sizes = {}
    if handle_invalid == "keep":
        sizes = {r["column"]: r["n"] for r in dictionary.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    for i, (col, name) in enumerate(columns.items()):
        own = dictionary.where(F.col("column") == i).select(F.col("value").alias("_value"), F.col("index").alias("_index"))
        joined = df.join(own, F.col(col).cast("string") == F.col("_value"), "left" if handle_invalid == "keep" else "inner")
        df = joined.withColumn(name, F.coalesce("_index", F.lit(float(sizes.get(i, 0))))).drop("_value", "_index")
    return df


def frequency_index(fit_on: DataFrame, apply_to: DataFrame, col: str, out_col: str, handle_invalid: str = "skip") -> DataFrame:
    """Index ``col`` by descending frequency in ``fit_on``; apply to ``apply_to``."""
    return apply_dictionary(apply_to, frequency_dictionary(fit_on, [col]), {col: out_col}, handle_invalid)


def index_columns(df: DataFrame, cols: Sequence[str], handle_invalid: str = "keep") -> DataFrame:
    """Index every column of ``cols`` into ``<col>_index``, all counted in one pass."""
    return apply_dictionary(df, frequency_dictionary(df, cols), {c: f"{c}_index" for c in cols}, handle_invalid)
