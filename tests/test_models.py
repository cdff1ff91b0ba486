"""Model jobs checked by their laws: held-out accuracy, RMSE against a baseline,
k-means optimality, PCA decorrelation, embedding determinism, approximate counts."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reportforge.operators import features as fe
from reportforge.operators import metrics, word_vectors
from reportforge.plans import business_reports, model_jobs, trip_reports
from reportforge.session import read_table
from tests.conftest import data_dir


def md5_train(key: str, seed: int = 5, fraction: float = 0.8) -> bool:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32 < fraction


@pytest.fixture(scope="module")
def sf01():
    return data_dir("sf0.1")


def accuracy(df):
    r = df.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("a")).first()
    return r["a"]


def test_als_acceptance_laws(spark, sf01):
    log = read_table(spark, sf01, "rec_log")
    train = [r["item_id"] for r in log.collect() if md5_train(f"{r['user_id']}:{r['item_id']}")]
    per_item = len(train) / len(set(train))
    scored = model_jobs.als_acceptance(spark, sf01).cache()
    assert {r[0] for r in scored.select("prediction").distinct().collect()} <= {1.0, -1.0}
    # What a factorisation can learn depends on the log rows per item.
    assert accuracy(scored) >= (0.70 if per_item >= 100 else 0.55 if per_item >= 10 else 0.0)
    reports = model_jobs.acceptance_reports(scored)
    assert set(reports) == {"metrics", "summary", "confusion"}
    for df in reports.values():
        assert df.count() > 0
    # every scored row is a test row of the hashed split
    keys = [f"{r['user_id']}:{r['item_id']}" for r in scored.select("user_id", "item_id").collect()]
    assert not any(md5_train(k) for k in keys)
    scored.unpersist()


def test_gbt_acceptance_laws(spark, sf001):
    scored = model_jobs.gbt_acceptance(spark, sf001).cache()
    assert {r[0] for r in scored.select("prediction").distinct().collect()} <= {0.0, 1.0}
    assert accuracy(scored) >= 0.70
    scored.unpersist()


def test_als_predictions_beat_mean(spark, sf001):
    ratings = read_table(spark, sf001, "profile_ratings").collect()
    train = [r for r in ratings if md5_train(f"{r['user_id']}:{r['item_id']}")]
    mean = sum(r["rating"] for r in train) / len(train)
    pred = model_jobs.als_predictions(spark, sf001).collect()
    assert pred
    assert all(math.isfinite(r["prediction"]) for r in pred)
    rmse = math.sqrt(sum((r["prediction"] - r["rating"]) ** 2 for r in pred) / len(pred))
    base = math.sqrt(sum((mean - r["rating"]) ** 2 for r in pred) / len(pred))
    assert rmse < base
    train_users = {r["user_id"] for r in train}
    train_items = {r["item_id"] for r in train}
    test_scored = [
        r for r in ratings
        if not md5_train(f"{r['user_id']}:{r['item_id']}") and r["user_id"] in train_users and r["item_id"] in train_items
    ]
    assert len(pred) == len(test_scored)


def test_als_rank_search_marks_one_best(spark, sf001):
    rows = model_jobs.als_rank_search(spark, sf001).collect()
    assert sorted(r["rank"] for r in rows) == [3, 4, 5]
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1
    assert best[0]["rmse"] == min(r["rmse"] for r in rows)
    ratings = read_table(spark, sf001, "profile_ratings").collect()
    train = [r for r in ratings if md5_train(f"{r['user_id']}:{r['item_id']}")]
    mean = sum(r["rating"] for r in train) / len(train)
    users, items = {r["user_id"] for r in train}, {r["item_id"] for r in train}
    scored = [
        r for r in ratings
        if not md5_train(f"{r['user_id']}:{r['item_id']}") and r["user_id"] in users and r["item_id"] in items
    ]
    base = math.sqrt(sum((mean - r["rating"]) ** 2 for r in scored) / len(scored))
    assert all(math.isfinite(r["rmse"]) and r["rmse"] < base for r in rows)


@pytest.mark.parametrize("job", [model_jobs.species_decision_tree, model_jobs.species_random_forest])
def test_species_classifiers_accuracy(spark, sf01, job):
    scored = job(spark, sf01).cache()
    labels = {r[0] for r in scored.select("label").distinct().collect()}
    preds = {r[0] for r in scored.select("prediction").distinct().collect()}
    assert preds <= labels | set(range(len(labels) + 1))
    assert accuracy(scored) >= 0.80
    scored.unpersist()


def test_classifier_comparison_metrics(spark, sf01):
    rows = model_jobs.species_classifier_comparison(spark, sf01).collect()
    assert {(r["model"], r["features"]) for r in rows} == {
        (m, f) for m in ("decision_tree", "random_forest") for f in ("raw", "pca")
    }
    for r in rows:
        for c in ("accuracy", "weighted_precision", "weighted_f1"):
            assert 0.0 <= r[c] <= 1.0
        if r["features"] == "raw":
            assert r["accuracy"] >= 0.80


def test_classification_metrics_by_hand(spark):
    scored = spark.createDataFrame(
        [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (2.0, 1.0)], "label double, prediction double"
    )
    m = metrics.classification_metrics(scored).first()
    assert m["accuracy"] == pytest.approx(3 / 5)
    # precision per class: 0 -> 1.0, 1 -> 1/3, 2 -> 0 (never predicted); weights 3/5, 1/5, 1/5
    assert m["weighted_precision"] == pytest.approx(3 / 5 * 1.0 + 1 / 5 * (1 / 3) + 0.0)
    f1_0, f1_1 = 2 * 1.0 * (2 / 3) / (1.0 + 2 / 3), 2 * (1 / 3) * 1.0 / (1 / 3 + 1.0)
    assert m["weighted_f1"] == pytest.approx(3 / 5 * f1_0 + 1 / 5 * f1_1)


def test_kmeans_assignments_are_nearest(spark, sf001):
    rows = model_jobs.kmeans_clusters(spark, sf001).collect()
    raw = {r["sample_id"]: r for r in read_table(spark, sf001, "measurements").collect()}
    centres = {r["cluster"]: (r["c1"], r["c2"], r["c3"], r["c4"]) for r in rows}
    assert len(centres) <= 3
    for r in rows:
        x = np.array([raw[r["sample_id"]][f] for f in ("f1", "f2", "f3", "f4")], dtype=float)
        dists = {c: float(((x - np.array(v)) ** 2).sum()) for c, v in centres.items()}
        assert r["sq_distance"] == pytest.approx(dists[r["cluster"]], rel=1e-9, abs=1e-9)
        assert dists[r["cluster"]] <= min(dists.values()) + 1e-9


def test_kmeans_cost_sweep_marks_lowest(spark, sf001):
    rows = model_jobs.kmeans_cost_sweep(spark, sf001).collect()
    assert [r["k"] for r in sorted(rows, key=lambda r: r["k"])] == [2, 5, 7, 10, 20, 40, 60, 100, 200, 400]
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1
    low = min(r["wssse"] for r in rows)
    assert best[0]["wssse"] == low
    assert best[0]["k"] == min(r["k"] for r in rows if r["wssse"] == low)
    assert all(r["wssse"] >= 0 and r["n_centres"] <= r["k"] for r in rows)


def test_pca_matches_numpy(spark, sf01):
    raw = [r for r in read_table(spark, sf01, "measurements").collect() if None not in (r["f1"], r["f2"], r["f3"], r["f4"])]
    x = np.array([[r["f1"], r["f2"], r["f3"], r["f4"]] for r in raw], dtype=float)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1][:3]
    want = {r["sample_id"]: np.abs(x[i] @ vecs[:, order]) for i, r in enumerate(raw)}
    got = model_jobs.measurement_pca(spark, sf01).collect()
    assert len(got) == len(raw)
    for r in got:
        assert np.allclose(np.abs([r["pc1"], r["pc2"], r["pc3"]]), want[r["sample_id"]], rtol=1e-6, atol=1e-6)
    pcs = np.array([[r["pc1"], r["pc2"], r["pc3"]] for r in got])
    corr = np.corrcoef(pcs, rowvar=False)
    assert np.allclose(corr - np.diag(np.diag(corr)), 0.0, atol=1e-6)


def test_keyword_embeddings_laws(spark, sf001):
    first = {(r["kind"], r["id"]): r["vector"] for r in model_jobs.keyword_embeddings(spark, sf001).collect()}
    again = {(r["kind"], r["id"]): r["vector"] for r in model_jobs.keyword_embeddings(spark, sf001).collect()}
    assert first == again
    assert all(len(v) == 5 and all(math.isfinite(x) for x in v) for v in first.values())
    lists = {("user", r["user_id"]): tuple(r["keywords"]) for r in model_jobs.user_keyword_lists(spark, sf001).collect()}
    by_list = {}
    for key, kw in lists.items():
        by_list.setdefault(kw, set()).add(tuple(first[key]))
    assert all(len(v) == 1 for v in by_list.values())


def test_rating_sample_size_and_layout_independence(spark, sf001):
    n = read_table(spark, sf001, "profile_ratings").count()
    a = sorted(tuple(r) for r in model_jobs.rating_sample(spark, sf001).collect())
    assert abs(len(a) - 0.3 * n) <= 5 * math.sqrt(0.3 * n) + 1
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in model_jobs.rating_sample(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert a == b
    originals = {tuple(r) for r in read_table(spark, sf001, "profile_ratings").collect()}
    assert set(a) <= originals


def test_sample_spreads_repeated_rows(spark):
    from reportforge.operators import sampling

    # one row repeated 250,000 times: a hot group bigger than a chunk
    df = spark.range(250_000).select(F.lit(1).alias("k"))
    n = sampling.sample_rows(df, 0.3, True, 5).count()
    assert abs(n - 75_000) <= 5 * math.sqrt(75_000) + 1


def approx_ok(pairs):
    errs = [abs(a - e) / e for a, e in pairs]
    return sum(x <= 0.05 for x in errs) >= 0.95 * len(errs) and max(errs) <= 0.15


def test_distinct_reviewers_approx(spark, sf001):
    got = {r["business_id"]: r["n_users_approx"] for r in business_reports.business_reviewer_counts_approx(spark, sf001).collect()}
    exact = {
        r["business_id"]: r["n"]
        for r in read_table(spark, sf001, "reviews").groupBy("business_id").agg(F.countDistinct("user_id").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    assert approx_ok([(got[k], exact[k]) for k in exact if exact[k]])


def test_stations_per_zip_approx(spark, sf001):
    got = {r["zip_code"]: r["n_stations_approx"] for r in trip_reports.zip_station_counts_approx(spark, sf001).collect()}
    trips = read_table(spark, sf001, "bike_trips").filter((F.col("id") != "Trip ID") & (F.col("zip_code") != "nil"))
    exact = {r["zip_code"]: r["n"] for r in trips.groupBy("zip_code").agg(F.countDistinct("start_station").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert approx_ok([(got[k], exact[k]) for k in exact if exact[k]])


def test_species_index_by_frequency(spark, sf001):
    idx = {r["species"]: r["label"] for r in model_jobs.species_index(spark, sf001).collect()}
    counts = {
        r["species"]: r["n"]
        for r in read_table(spark, sf001, "measurements").filter(F.col("species").isNotNull()).groupBy("species").count().withColumnRenamed("count", "n").collect()
    }
    ranked = sorted(counts, key=lambda s: (-counts[s], s))
    assert [idx[s] for s in ranked] == [float(i) for i in range(len(ranked))]


def test_feature_assembly_keeps_repeats(spark, sf001):
    rows = fe.measurement_rows(read_table(spark, sf001, "measurements"))
    full = read_table(spark, sf001, "measurements").dropna(subset=["f1", "f2", "f3", "f4"])
    assert rows.count() == full.count()


def test_weighted_split_parts(spark, sf001):
    from reportforge.functions.splits import pair_key
    from reportforge.operators import sampling

    ratings = read_table(spark, sf001, "profile_ratings")
    key = pair_key(F.col("user_id"), F.col("item_id"))
    parts = sampling.weighted_split(ratings, key, [8, 0, 2]).groupBy("split").count().collect()
    assert {r["split"] for r in parts} <= {0, 2}
    two = sampling.weighted_split(ratings, key, [0.8, 0.2]).select("user_id", "item_id", "split").collect()
    for r in two:
        assert (r["split"] == 0) == md5_train(f"{r['user_id']}:{r['item_id']}")
    with pytest.raises(ValueError):
        sampling.weighted_split(ratings, key, [0, 0])


def test_keyword_vectors_ignore_partitioning(spark, sf001):
    lists = fe.user_keyword_lists(read_table(spark, sf001, "user_keywords"))
    few, many = (
        {r["keyword"]: r["parts"] for r in word_vectors.keyword_vectors(lists.repartition(n)).collect()} for n in (3, 8)
    )
    assert few == many


def test_keywords_of_a_group_lie_together(spark):
    # Made-up lists: five groups of twelve keywords, mixed with keywords that any list may hold.
    rng = np.random.default_rng(1)
    rows = []
    for i in range(1500):
        words = [f"g{i % 5}-{j}" for j in rng.choice(12, 5, replace=False)] + [f"any-{j}" for j in rng.integers(0, 30, 2)]
        rows.append((i, words))
    rows += [(2000 + i, [f"alone-{i}"]) for i in range(50)] + [(3000, []), (3001, None)]
    lists = spark.createDataFrame(rows, "user_id bigint, keywords array<string>")
    vectors = {r["keyword"]: np.array(r["parts"], float) for r in word_vectors.keyword_vectors(lists).collect()}
    grouped = sorted(k for k in vectors if k.startswith("g"))
    for word in grouped:
        distance = {other: np.linalg.norm(vectors[word] - vectors[other]) for other in grouped if other != word}
        nearest = sorted(distance, key=distance.get)[:11]
        assert {other.split("-")[0] for other in nearest} == {word.split("-")[0]}


def test_keyword_vectors_of_few_or_no_lists(spark):
    lists = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "a"])], "user_id bigint, keywords array<string>")
    assert {r["keyword"]: len(r["parts"]) for r in word_vectors.keyword_vectors(lists).collect()} == {"a": 5, "b": 5}
    assert word_vectors.keyword_vectors(lists.limit(0)).count() == 0


def test_similar_items_share_a_category(spark):
    base = data_dir("sf0.1")
    items = {r["item_id"]: r for r in read_table(spark, base, "rec_items").collect()}
    rows = model_jobs.similar_items(spark, base).collect()
    apart = [r for r in rows if not set(items[r["item_id"]]["keywords"].split(";")) & set(items[r["similar_item_id"]]["keywords"].split(";"))]

    def matching(some):
        top = [(items[r["item_id"]]["category"].split(".")[0], items[r["similar_item_id"]]["category"].split(".")[0]) for r in some]
        return sum(a == b for a, b in top) / len(top)

    assert matching(rows) >= 0.6 and matching(apart) >= 0.5


def test_predictions_meet_the_actual_values_of_their_pair(spark):
    predicted = spark.createDataFrame([(1, 1, 3.0), (1, 2, 4.0), (2, 1, 5.0)], "user_id bigint, item_id bigint, prediction double")
    actual = spark.createDataFrame([(1, 1, 1.0), (1, 1, 2.0), (2, 2, 9.0), (2, 1, 5.0)], "user_id bigint, item_id bigint, rating double")
    paired = metrics.align_predictions(predicted, actual)
    assert sorted(tuple(r) for r in paired.collect()) == [(1, 1, 3.0, 1.0), (1, 1, 3.0, 2.0), (2, 1, 5.0, 5.0)]
    assert tuple(metrics.rmse(paired, "prediction", "rating").first()) == (3, pytest.approx((5 / 3) ** 0.5))


def test_acceptance_study_judges_all_models_on_the_same_rows(spark, sf001, tmp_path):
    folder = str(tmp_path / "study")
    rows = {r["model"]: r for r in model_jobs.acceptance_study(spark, sf001, folder).collect()}
    assert set(rows) == {"factorisation", "boosted_trees", "majority"}
    assert len({r["n"] for r in rows.values()}) == 1
    assert rows["boosted_trees"]["accuracy"] >= 0.70
    counts = [r[0].split("\t") for r in spark.read.text(f"{folder}/confusion").collect()]
    assert sum(int(n) for model, _, _, n in counts if model == "majority") == rows["majority"]["n"]
