"""Text features and models: built-in features equal MLlib's, persistence, quality."""

from __future__ import annotations

import math

from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import functions as F

from quarry.operators import ml
from quarry.plans import reviews


def test_tokens_equal_mllib_tokenizer(spark, odd_root):
    df = spark.read.parquet(f"{odd_root}/review_texts.parquet").where(F.col("text").isNotNull())
    mine = df.select("review_id", ml.tokens("text").alias("t"))
    theirs = Tokenizer(inputCol="text", outputCol="t").transform(df).select("review_id", "t")
    assert mine.exceptAll(theirs).count() == 0 and theirs.exceptAll(mine).count() == 0


def test_tokens_keep_inner_and_leading_empty_tokens(spark):
    df = spark.createDataFrame([("  Ab\tC  ",), (None,)], "text STRING")
    got = [r[0] for r in df.select(ml.tokens("text")).collect()]
    assert got == [["", "", "ab", "c"], None]


def test_term_counts_equal_hashing_tf(spark, odd_root):
    df = spark.read.parquet(f"{odd_root}/review_texts.parquet").where(F.col("text").isNotNull())
    mine = {(r.review_id, r.bucket): r.tf for r in ml.term_counts(df, "review_id", "text").collect()}
    words = Tokenizer(inputCol="text", outputCol="w").transform(df)
    vec = HashingTF(inputCol="w", outputCol="v", numFeatures=1000).transform(words)
    theirs = {}
    for r in vec.select("review_id", "v").collect():
        for i, x in zip(r.v.indices, r.v.values):
            theirs[(r.review_id, int(i))] = float(x)
    assert mine == theirs


def test_classifier_persists_and_scores_well(spark, odd_root, tmp_path):
    df = spark.read.parquet(f"{odd_root}/review_texts.parquet")
    model_path, pipeline_path = str(tmp_path / "model"), str(tmp_path / "pipeline")
    unlabelled = reviews.train_text_classifier(df, model_path, pipeline_path)
    assert unlabelled.count() == df.where(F.col("label").isNull() & F.col("text").isNotNull()).count()
    scored = reviews.score_reviews(df, model_path)
    labelled = scored.join(df.select("review_id", "label"), "review_id").where(F.col("label").isNotNull())
    accuracy = labelled.where(F.col("prediction") == F.col("label")).count() / labelled.count()
    assert accuracy >= 0.75
    probs = [r.probability for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 and not math.isnan(p) for p in probs)
    again = {r.review_id: r.probability for r in reviews.score_reviews(df, model_path).collect()}
    first = {r.review_id: r.probability for r in scored.collect()}
    assert again == first
    from pyspark.ml import Pipeline

    stages = Pipeline.load(pipeline_path).getStages()
    assert [type(s).__name__ for s in stages] == ["Tokenizer", "HashingTF", "LogisticRegression"]
    reviews.train_text_classifier(df, model_path, pipeline_path)


def test_correlations_have_six_rows(spark, small_root):
    out = reviews.line_feature_correlation_job(spark, small_root).collect()
    assert len(out) == 6
    lines = spark.read.parquet(f"{small_root}/order_lines.parquet").dropna(subset=["price", "quantity", "discount"])
    want = lines.stat.corr("price", "discount")
    got = [r.r for r in out if r.method == "pearson" and r.feature_i == "price" and r.feature_j == "discount"][0]
    assert math.isclose(got, want, rel_tol=1e-9)


def test_chi_square_matches_hand_computation(spark, small_root):
    df = spark.read.parquet(f"{small_root}/review_texts.parquet").where(F.col("label").isNotNull() & F.col("rating").isNotNull())
    rows = {r.feature: r for r in reviews.review_chi_square(spark.read.parquet(f"{small_root}/review_texts.parquet")).collect()}
    table = df.groupBy("channel", "label").count().collect()
    n = sum(r["count"] for r in table)
    row_tot, col_tot = {}, {}
    for r in table:
        row_tot[r.channel] = row_tot.get(r.channel, 0) + r["count"]
        col_tot[r.label] = col_tot.get(r.label, 0) + r["count"]
    obs = {(r.channel, r.label): r["count"] for r in table}
    stat = sum((obs.get((a, b), 0) - row_tot[a] * col_tot[b] / n) ** 2 / (row_tot[a] * col_tot[b] / n) for a in row_tot for b in col_tot)
    assert math.isclose(rows["channel"].statistic, stat, rel_tol=1e-9)
    assert rows["channel"].dof == (len(row_tot) - 1) * (len(col_tot) - 1)
    assert 0.0 <= rows["channel"].p_value <= 1.0


def test_indexes_equal_the_library_indexer_and_nothing_is_collected(spark, monkeypatch):
    from pyspark.ml.feature import StringIndexer

    from quarry.operators import ml

    rows = [(i, ["b", "a", "c", None, "", "é"][i * i % 6], f"v{i % 40}") for i in range(300)]
    df = spark.createDataFrame(rows, "id INT, x STRING, y STRING").repartition(5)
    model = StringIndexer(inputCols=["x", "y"], outputCols=["x_index", "y_index"], handleInvalid="keep", stringOrderType="frequencyDesc").fit(df)
    assert sorted(map(repr, ml.index_columns(df, ["x", "y"]).collect())) == sorted(map(repr, model.transform(df).collect()))
    seen = df.where("id < 20")
    found = ml.frequency_index(seen, df, "y", "i", "skip")
    assert found.count() == 160 and found.select("i").distinct().count() == 20
    assert ml.index_columns(df.limit(0), ["x"]).count() == 0


def test_term_counts_read_sparse_entries(spark):
    from quarry.operators import ml

    df = spark.createDataFrame([(1, "red fox red"), (2, ""), (3, None)], "id INT, text STRING")
    found = ml.term_counts(df, "id", "text", 1 << 18)
    assert sorted((r.id, r.tf) for r in found.collect()) == [(1, 1.0), (1, 2.0), (2, 1.0)]
    assert "vector_to_array" not in found._jdf.queryExecution().optimizedPlan().toString()
