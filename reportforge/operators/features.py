"""Feature preparation: labels, keyword lists, keyword embeddings, species index, PCA.

Parsing stays in JVM column expressions.  Model fitting uses ``pyspark.ml``;
only fitted models (a label list, principal components) reach the driver, never
the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import PCA, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportforge.functions.parsing import keyword_ids_in_order, keyword_ids_numeric
from reportforge.operators.word_vectors import embed, keyword_vectors
from reportforge.session import run_concurrently

MEASUREMENT_COLUMNS = ("f1", "f2", "f3", "f4")


def binarize_feedback(df: DataFrame, col: str = "result", mode: str = "label") -> DataFrame:
    """Replace ``col`` by a binary outcome.

    ``label`` mode: -1 becomes 0.0 and anything else 1.0 (column ``label``).
    ``sign`` mode: values >= 0 become 1.0, others -1.0 (column ``label``).
    """
    c = F.col(col)
    if mode == "label":
        out = F.when(c == -1, F.lit(0.0)).otherwise(F.lit(1.0))
    elif mode == "sign":
        out = F.when(c >= 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return df.withColumn("label", out)


def acceptance_labels(rec_log: DataFrame) -> DataFrame:
    """(user_id, item_id, label): 0.0 for a rejected recommendation, else 1.0."""
    return binarize_feedback(rec_log, "result", "label").select("user_id", "item_id", "label")


def user_keyword_lists(user_keywords: DataFrame) -> DataFrame:
    """(user_id, keywords): keyword ids of each profile, numerically sorted, weights dropped."""
    return user_keywords.select("user_id", keyword_ids_numeric(F.col("keywords")).alias("keywords"))


def item_keyword_lists(items: DataFrame) -> DataFrame:
    """(item_id, keywords): keyword ids of each item in written order."""
    return items.select("item_id", keyword_ids_in_order(F.col("keywords")).alias("keywords"))


def join_features(log: DataFrame, item_features: DataFrame, user_features: DataFrame) -> DataFrame:
    """Attach item, then user, features to each interaction; rows missing either drop out."""
    return log.join(item_features, "item_id", "inner").join(user_features, "user_id", "inner")


def interaction_features(rec_log: DataFrame, user_keywords: DataFrame, items: DataFrame) -> DataFrame:
    """Labelled recommendations with the user's and the item's keyword lists."""
    labels = acceptance_labels(rec_log)
    items_kw = item_keyword_lists(items).withColumnRenamed("keywords", "item_keywords")
    users_kw = user_keyword_lists(user_keywords).withColumnRenamed("keywords", "user_keywords")
    return join_features(labels, items_kw, users_kw).select(
        "user_id", "item_id", "label", "user_keywords", "item_keywords"
    )


def list_vectors(user_keywords: DataFrame, items: DataFrame, size: int = 5, seed: int = 5) -> tuple[DataFrame, DataFrame]:
    """``(user_id, vector)`` and ``(item_id, vector)`` from keyword vectors trained apart, side by side."""
    kinds = [user_keyword_lists(user_keywords), item_keyword_lists(items)]
    trained = run_concurrently([lambda lists=lists: keyword_vectors(lists, size, seed) for lists in kinds])
    users, item_vectors = (embed(lists, vectors, size) for lists, vectors in zip(kinds, trained, strict=True))
    return users, item_vectors


def keyword_embeddings(user_keywords: DataFrame, items: DataFrame, size: int = 5, seed: int = 5) -> DataFrame:
    """(kind, id, vector) for every user and item, with separate keyword vectors for the two kinds."""
    users, item_vectors = list_vectors(user_keywords, items, size, seed)
    return users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "vector").unionByName(
        item_vectors.select(F.lit("item").alias("kind"), F.col("item_id").alias("id"), "vector")
    )


def measurement_rows(measurements: DataFrame) -> DataFrame:
    """Measurement rows with all four features present (repeats kept)."""
    cond = F.lit(True)
    for c in MEASUREMENT_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return measurements.filter(cond)


def assemble_features(df: DataFrame, cols: Sequence[str], output: str = "features") -> DataFrame:
    """Concatenate numeric or vector columns into one vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=output).transform(df)


def index_labels(df: DataFrame, col: str = "species", output: str = "label"):
    """Fit a label indexer: most frequent class 0.0, ties alphabetical."""
    return StringIndexer(
        inputCol=col, outputCol=output, stringOrderType="frequencyDesc", handleInvalid="error"
    ).fit(df)


def species_index(measurements: DataFrame) -> DataFrame:
    """(species, n, label): label 0.0 for the most frequent species, ties by name."""
    counts = measurements.groupBy("species").agg(F.count(F.lit(1)).alias("n"))
    model = index_labels(measurements.filter(F.col("species").isNotNull()), "species")
    labels = model.labels
    mapping = F.create_map(*[x for i, s in enumerate(labels) for x in (F.lit(s), F.lit(float(i)))])
    return counts.filter(F.col("species").isNotNull()).select(
        "species", "n", F.element_at(mapping, F.col("species")).alias("label")
    )


def pca_model(df: DataFrame, k: int = 3, input_col: str = "features"):
    """Fit PCA on ``input_col``; the projection of a row is not centred."""
    return PCA(k=k, inputCol=input_col, outputCol="pca").fit(df)


def measurement_pca(measurements: DataFrame, k: int = 3) -> DataFrame:
    """(sample_id, pc1..pck): raw features projected on the leading components."""
    rows = assemble_features(measurement_rows(measurements), MEASUREMENT_COLUMNS)
    projected = pca_model(rows, k).transform(rows)
    arr = vector_to_array("pca")
    return projected.select("sample_id", *[arr[i].alias(f"pc{i + 1}") for i in range(k)])


# Reference SQL (DuckDB dialect).
ACCEPTANCE_LABELS_SQL = """
SELECT user_id, item_id, CASE WHEN result = -1 THEN 0.0 ELSE 1.0 END::DOUBLE AS label FROM rec_log
"""

ACCEPTANCE_LABEL_SUMMARY_SQL = """
WITH l AS (SELECT CASE WHEN result = -1 THEN 0.0 ELSE 1.0 END::DOUBLE AS label FROM rec_log)
SELECT 'label' AS column_name, COUNT(label) AS n, AVG(label) AS mean, STDDEV_SAMP(label) AS stddev,
       MIN(label) AS min, MAX(label) AS max FROM l
"""

USER_KEYWORD_LISTS_SQL = """
SELECT user_id,
       list_transform(
         list_sort(list_transform(
           list_filter(list_transform(string_split(keywords, ';'), lambda e: split_part(e, ':', 1)),
                       lambda i: regexp_full_match(i, '[0-9]+')),
           lambda i: {'v': TRY_CAST(i AS DECIMAL(38,0)), 's': i})),
         lambda p: p.s) AS keywords
FROM user_keywords
"""

ITEM_KEYWORD_LISTS_SQL = """
SELECT item_id, list_filter(string_split(keywords, ';'), lambda e: e <> '') AS keywords FROM rec_items
"""

INTERACTION_FEATURES_SQL = f"""
WITH u AS ({USER_KEYWORD_LISTS_SQL}), i AS ({ITEM_KEYWORD_LISTS_SQL})
SELECT l.user_id, l.item_id, CASE WHEN l.result = -1 THEN 0.0 ELSE 1.0 END::DOUBLE AS label,
       u.keywords AS user_keywords, i.keywords AS item_keywords
FROM rec_log l JOIN i ON i.item_id = l.item_id JOIN u ON u.user_id = l.user_id
"""

SPECIES_INDEX_SQL = """
WITH c AS (SELECT species, COUNT(*) AS n FROM measurements WHERE species IS NOT NULL GROUP BY species)
SELECT species, n, (ROW_NUMBER() OVER (ORDER BY n DESC, species ASC) - 1)::DOUBLE AS label FROM c
"""
