"""Model jobs: recommendation acceptance, profile ratings, species classifiers, clustering.

Splits are deterministic hashes of a key (``md5('5:' + key)``), so repeated
rows stay on one side and reruns on any cluster give the same sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reportforge.functions.splits import pair_key, train_side
from reportforge.operators import features as fe
from reportforge.operators import models as mo
from reportforge.operators import sampling as sa
from reportforge.operators.metrics import classification_metrics, confusion_counts, rmse
from reportforge.operators.ratings import top_items_with_support
from reportforge.operators.relational import column_summary
from reportforge.operators.recommend import most_similar, top_unrated
from reportforge.operators.word_vectors import embed, keyword_vectors
from reportforge.session import durable, read_table, run_concurrently, scratch_path
from reportforge.sources.sinks import sink_tsv

# Cluster counts tried by the k-means cost sweep.
KMEANS_SWEEP_KS = (2, 5, 7, 10, 20, 40, 60, 100, 200, 400)
# Ranks tried by the rating-model rank search.
ALS_RANKS = (3, 4, 5)


# ---- recommendation acceptance -------------------------------------------------

def acceptance_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged recommendation outcomes as 0/1 labels."""
    return fe.acceptance_labels(read_table(spark, base_dir, "rec_log"))


def acceptance_label_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of the acceptance labels."""
    return column_summary(acceptance_labels(spark, base_dir), ["label"])


def user_keyword_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's keyword ids in numeric order."""
    return fe.user_keyword_lists(read_table(spark, base_dir, "user_keywords"))


def item_keyword_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item's keyword ids in written order."""
    return fe.item_keyword_lists(read_table(spark, base_dir, "rec_items"))


def interaction_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled recommendations with user and item keyword lists."""
    return fe.interaction_features(
        read_table(spark, base_dir, "rec_log"),
        read_table(spark, base_dir, "user_keywords"),
        read_table(spark, base_dir, "rec_items"),
    )


def keyword_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-number embeddings of every user's and item's keyword list."""
    return fe.keyword_embeddings(
        read_table(spark, base_dir, "user_keywords"), read_table(spark, base_dir, "rec_items")
    )


def similar_items(spark: SparkSession, base_dir: str, k: int = 10, size: int = 10) -> DataFrame:
    """The ten items closest in meaning to every item, by keyword vectors learned from user and item lists."""
    items = fe.item_keyword_lists(read_table(spark, base_dir, "rec_items"))
    lists = items.select("keywords").unionByName(user_keyword_lists(spark, base_dir).select("keywords"))
    known = items.filter(F.size("keywords") > 0)
    return most_similar(embed(known, keyword_vectors(lists, size), size), k)


def _acceptance_sides(rows: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """The train and test rows of the 80/20 split by ``user_id:item_id``."""
    keyed = rows.withColumn("_train", train_side(pair_key(col("user_id"), col("item_id")), 0.8, seed))
    return keyed.filter(col("_train")).drop("_train"), keyed.filter(~col("_train")).drop("_train")


def _fit_acceptance_als(train: DataFrame, seed: int) -> mo.RatingModel:
    rated = train.select("user_id", "item_id", col("result").cast("double").alias("rating"))
    return mo.fit_als(rated, "rating", rank=3, iters=5, reg=0.1, seed=seed)


def als_acceptance_scored(rec_log: DataFrame, seed: int = 5) -> DataFrame:
    """Score held-out recommendations with a rank-3 factorisation of the +1/-1 log.

    Rows split by ``user_id:item_id``; the model is fitted on the raw result
    of training rows; test rows with a user or item unseen in training drop
    out; label and prediction are the signs (+1 for >= 0, else -1).
    """
    train, test = _acceptance_sides(rec_log, seed)
    scored = mo.als_predict(_fit_acceptance_als(train, seed), test.select("user_id", "item_id", "result"))
    return scored.select(
        "user_id", "item_id", _sign(col("result")).alias("label"), _sign(col("prediction")).alias("prediction")
    )


def _sign(c):
    return F.when(c >= 0, F.lit(1.0)).otherwise(F.lit(-1.0))


def als_acceptance(spark: SparkSession, base_dir: str, reports: str | None = None) -> DataFrame:
    """Predicted acceptance (+1/-1) of held-out recommendations from a rank-3 factorisation.

    Accuracy, column summary and confusion counts are written below ``reports``.
    """
    scored = durable(als_acceptance_scored(read_table(spark, base_dir, "rec_log")))
    _write_reports(acceptance_reports(scored), reports or scratch_path(spark, "als-acceptance"))
    return scored


def acceptance_reports(scored: DataFrame) -> dict[str, DataFrame]:
    """The reports of an acceptance model: accuracy, label/prediction summary, confusion counts."""
    return {
        "metrics": classification_metrics(scored),
        "summary": column_summary(scored, ["label", "prediction"]),
        "confusion": confusion_counts(scored),
    }


def _write_reports(reports: dict[str, DataFrame], folder: str) -> None:
    """Write each report as tab-separated lines to its own new folder in ``folder``."""
    for name, rows in reports.items():
        sink_tsv(rows, f"{folder.rstrip('/')}/{name}")


def acceptance_examples(rec_log: DataFrame, user_keywords: DataFrame, items: DataFrame, seed: int = 5) -> DataFrame:
    """Labelled recommendations with ten features: the item's keyword vector, then the user's."""
    user_vecs, item_vecs = fe.list_vectors(user_keywords, items, 5, seed)
    rows = fe.join_features(
        fe.acceptance_labels(rec_log), item_vecs.withColumnRenamed("vector", "_item"), user_vecs.withColumnRenamed("vector", "_user")
    )
    return rows.select("user_id", "item_id", "label", array_to_vector(F.concat("_item", "_user")).alias("features"))


def gbt_acceptance(spark: SparkSession, base_dir: str, reports: str | None = None) -> DataFrame:
    """Predicted acceptance (0/1) of held-out recommendations from boosted trees.

    The label summary is written below ``reports`` before training, accuracy and
    confusion counts after it.
    """
    folder = reports or scratch_path(spark, "gbt-acceptance")
    tables = [read_table(spark, base_dir, t) for t in ("rec_log", "user_keywords", "rec_items")]
    examples = durable(acceptance_examples(*tables))
    _write_reports({"labels": column_summary(examples, ["label"])}, folder)
    train, test = _acceptance_sides(examples, 5)
    scored = durable(mo.fit_gbt(train, "features", iters=10, seed=5).transform(test).select("user_id", "item_id", "label", "prediction"))
    _write_reports(acceptance_reports(scored), folder)
    return scored


def acceptance_study(spark: SparkSession, base_dir: str, reports: str | None = None) -> DataFrame:
    """Factorisation, boosted trees and the commoner answer judged on the same held-out recommendations.

    Test rows are those whose user and item both occur in the log's train rows.
    Split sizes and the label summary are written below ``reports`` before
    training, counts per model, label and prediction after it.
    """
    folder = reports or scratch_path(spark, "acceptance-study")
    log, user_keywords, items = (read_table(spark, base_dir, t) for t in ("rec_log", "user_keywords", "rec_items"))
    examples = durable(acceptance_examples(log, user_keywords, items))
    train, test = _acceptance_sides(examples, 5)
    sides = train.select(F.lit("train").alias("split")).unionByName(test.select(F.lit("test").alias("split")))
    _write_reports({"split": sa.split_sizes(sides), "labels": column_summary(examples, ["label"])}, folder)
    ones = train.agg(F.avg("label").alias("share")).first()["share"]
    majority = 1.0 if ones is not None and ones > 0.5 else 0.0
    factors, trees = run_concurrently(
        [lambda: _fit_acceptance_als(_acceptance_sides(log, 5)[0], 5), lambda: mo.fit_gbt(train, "features", iters=10, seed=5)]
    )
    scored = mo.als_predict(factors, test).withColumnRenamed("prediction", "_score")
    scored = durable(
        trees.transform(scored).select(
            "label",
            F.when(col("_score") >= 0, 1.0).otherwise(0.0).alias("factorisation"),
            col("prediction").alias("boosted_trees"),
            F.lit(majority).alias("majority"),
        )
    )
    models = ("factorisation", "boosted_trees", "majority")
    answers = scored.select("label", F.inline(F.array(*[F.struct(F.lit(m).alias("model"), col(m).alias("prediction")) for m in models])))
    _write_reports({"confusion": answers.groupBy("model", "label", "prediction").agg(F.count(F.lit(1)).alias("n"))}, folder)
    n = scored.count()
    rows = [(m, n, *classification_metrics(scored, "label", m).first()) for m in models]
    return spark.createDataFrame(
        rows, "model string, n bigint, accuracy double, weighted_precision double, weighted_f1 double"
    )


# ---- profile ratings ----------------------------------------------------------

def top_profiles_with_support(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best-rated profiles with more than fifty ratings."""
    return top_items_with_support(read_table(spark, base_dir, "profile_ratings"))


def rating_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded 30% sample of the ratings, with replacement."""
    return sa.sample_rows(read_table(spark, base_dir, "profile_ratings"), 0.3, True, 5)


def rating_split(spark: SparkSession, base_dir: str, reports: str | None = None) -> DataFrame:
    """Every rating with its side of the deterministic 80/20 split; the sizes are written below ``reports``."""
    split = sa.rating_split(read_table(spark, base_dir, "profile_ratings"))
    _write_reports({"sizes": sa.split_sizes(split)}, reports or scratch_path(spark, "rating-split"))
    return split


def _als_sides(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    split = sa.rating_split(ratings)
    train = split.filter(col("split") == "train").drop("split")
    test = split.filter(col("split") == "test").drop("split")
    return train, test


def als_predictions(spark: SparkSession, base_dir: str, rank: int = 3) -> DataFrame:
    """Held-out rating predictions of a rank-3 factorisation model."""
    train, test = _als_sides(read_table(spark, base_dir, "profile_ratings"))
    model = mo.fit_als(train, "rating", rank=rank)
    return mo.als_predict(model, test).select("user_id", "item_id", "rating", "prediction")


def als_rank_search(spark: SparkSession, base_dir: str, ranks: Sequence[int] = ALS_RANKS) -> DataFrame:
    """Held-out RMSE per factorisation rank, marking the lowest."""
    train, test = _als_sides(read_table(spark, base_dir, "profile_ratings"))
    return mo.als_rank_search(train, test, ranks)


def profile_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten profiles each user should rate highest among those they have not rated."""
    ratings = read_table(spark, base_dir, "profile_ratings")
    return top_unrated(mo.fit_als(ratings, "rating", rank=3, iters=5, reg=0.1), ratings, k)


def profile_recommendation_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ratings study as long-form rows ``(step, key, value)``.

    Steps: the 30% sample size, the top profiles of that sample, the split
    sizes, the RMSE of each rank and the chosen rank.  The sample is cached
    once and feeds every later step, as in the original study.
    """
    ratings = read_table(spark, base_dir, "profile_ratings")
    sample = sa.sample_rows(ratings, 0.3, True, 5).cache()
    try:
        parts = [
            sample.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
                F.lit("sample_size").alias("step"), F.lit("rows").alias("key"), "value"
            ),
            top_items_with_support(sample).select(
                F.lit("top_profile").alias("step"), col("item_id").cast("string").alias("key"),
                col("mean").alias("value"),
            ),
        ]
        split = sa.rating_split(sample)
        parts.append(
            sa.split_sizes(split).select(
                F.lit("split_size").alias("step"), col("split").alias("key"), col("n").cast("double").alias("value")
            )
        )
        train = split.filter(col("split") == "train").drop("split")
        test = split.filter(col("split") == "test").drop("split")
        search = mo.als_rank_search(train, test, ALS_RANKS)
        parts.append(
            search.select(F.lit("rank_rmse").alias("step"), col("rank").cast("string").alias("key"), col("rmse").alias("value"))
        )
        parts.append(
            search.filter(col("is_best")).select(
                F.lit("best_rank").alias("step"), col("rank").cast("string").alias("key"), col("rmse").alias("value")
            )
        )
        report = parts[0]
        for p in parts[1:]:
            report = report.unionByName(p)
        return _materialise(report)
    finally:
        sample.unpersist()


def _materialise(df: DataFrame) -> DataFrame:
    """Compute the report once into the checkpoint folder, while its inputs are cached."""
    return durable(df)


# ---- species classifiers and clustering ------------------------------------------

def _measurements(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.measurement_rows(read_table(spark, base_dir, "measurements"))


def species_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Species names mapped to class labels by falling frequency."""
    return fe.species_index(read_table(spark, base_dir, "measurements"))


def measurement_pca(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four measurements projected on their three leading principal components."""
    return fe.measurement_pca(read_table(spark, base_dir, "measurements"))


def _labelled(spark: SparkSession, base_dir: str, seed: int = 5) -> DataFrame:
    raw = read_table(spark, base_dir, "measurements")
    rows = fe.measurement_rows(raw)
    indexer = fe.index_labels(raw.filter(col("species").isNotNull()), "species")
    data = indexer.transform(rows)
    data = fe.assemble_features(data, fe.MEASUREMENT_COLUMNS)
    return data.withColumn("_train", train_side(col("sample_id").cast("string"), 0.8, seed))


def _fit_and_score(data: DataFrame, kind: str, features: str = "features") -> DataFrame:
    train = data.filter(col("_train"))
    model = mo.fit_tree(train, features) if kind == "decision_tree" else mo.fit_forest(train, features)
    return model.transform(data.filter(~col("_train")))


def species_decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out species predictions of a depth-5 decision tree on the raw measurements."""
    scored = _fit_and_score(_labelled(spark, base_dir), "decision_tree")
    return scored.select("sample_id", "label", "prediction")


def species_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out species predictions of a five-tree random forest on the raw measurements."""
    scored = _fit_and_score(_labelled(spark, base_dir), "random_forest")
    return scored.select("sample_id", "label", "prediction")


def species_classifier_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tree and forest on raw and PCA features over one shared split: four metric rows.

    PCA is fitted on all rows before the split, as the original comparison does.
    """
    data = _labelled(spark, base_dir)
    data = fe.pca_model(data, 3).transform(data).cache()
    def evaluate(kind: str, feats: str, column: str) -> tuple:
        m = classification_metrics(_fit_and_score(data, kind, column)).first()
        return kind, feats, m["accuracy"], m["weighted_precision"], m["weighted_f1"]

    try:
        parts = run_concurrently(
            [
                lambda kind=kind, feats=feats, column=column: evaluate(kind, feats, column)
                for kind in ("decision_tree", "random_forest")
                for feats, column in (("raw", "features"), ("pca", "pca"))
            ]
        )
    finally:
        data.unpersist()
    return spark.createDataFrame(
        parts, "model string, features string, accuracy double, weighted_precision double, weighted_f1 double"
    )


def kmeans_clusters(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Each specimen's k-means cluster (k = 3), its centre and squared distance."""
    rows = fe.assemble_features(_measurements(spark, base_dir), fe.MEASUREMENT_COLUMNS)
    model = mo.fit_kmeans(rows, k)
    assigned = mo.assign_clusters(rows, model, fe.MEASUREMENT_COLUMNS)
    return assigned.select(
        "sample_id", col("cluster").cast("int").alias("cluster"), "c1", "c2", "c3", "c4", "sq_distance"
    )


def kmeans_cost_sweep(spark: SparkSession, base_dir: str, ks: Sequence[int] = KMEANS_SWEEP_KS) -> DataFrame:
    """k-means cost for each k in ``ks`` with the lowest marked (smallest k on a tie).

    The feature rows are cached once for all fits, which run side by side.  The cost is recomputed from
    the returned centres, so it is the true cost of what the model outputs.
    """
    rows = fe.assemble_features(_measurements(spark, base_dir), fe.MEASUREMENT_COLUMNS).cache()
    def evaluate(k: int) -> tuple[int, int, float]:
        model = mo.fit_kmeans(rows, k)
        cost = mo.assign_clusters(rows, model, fe.MEASUREMENT_COLUMNS).agg(
            F.sum("sq_distance").alias("w")
        ).first()["w"]
        return int(k), len(model.clusterCenters()), float(cost or 0.0)

    try:
        results = run_concurrently([lambda k=k: evaluate(k) for k in ks])
    finally:
        rows.unpersist()
    best = min(range(len(results)), key=lambda i: (results[i][2], results[i][0]))
    out = [(k, n, w, i == best) for i, (k, n, w) in enumerate(results)]
    return spark.createDataFrame(out, "k int, n_centres int, wssse double, is_best boolean")
