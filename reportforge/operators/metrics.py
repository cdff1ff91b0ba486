"""Evaluation: RMSE, confusion counts and weighted classification metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def align_predictions(predicted: DataFrame, actual: DataFrame) -> DataFrame:
    """Pair predictions with actual values on (user_id, item_id).

    A pair present n times on both sides yields n*n rows, as an inner join does.
    """
    return predicted.join(actual, ["user_id", "item_id"], "inner")


def rmse(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """(n, rmse): root mean squared error over the rows; NULL rmse for no rows."""
    err = F.col(prediction) - F.col(label)
    return scored.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(label, prediction, n) for every observed pair."""
    return scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )


def classification_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(accuracy, weighted_precision, weighted_f1) from the confusion counts.

    Per-class precision and F1 are weighted by the true-class share; a class
    that is never predicted has precision 0.  Only the (label, prediction)
    count table is aggregated further, so the cost is one pass over the rows.
    """
    cc = confusion_counts(scored, label, prediction)
    correct = cc.filter(F.col("label") == F.col("prediction")).select(
        F.col("label").alias("cls"), F.col("n").alias("tp")
    )
    actual = cc.groupBy(F.col("label").alias("cls")).agg(F.sum("n").alias("support"))
    predicted = cc.groupBy(F.col("prediction").alias("cls")).agg(F.sum("n").alias("npred"))
    per_class = (
        actual.join(predicted, "cls", "left")
        .join(correct, "cls", "left")
        .fillna(0, ["npred", "tp"])
        .select(
            "cls",
            "support",
            "tp",
            F.when(F.col("npred") > 0, F.col("tp") / F.col("npred")).otherwise(F.lit(0.0)).alias("precision"),
            (F.col("tp") / F.col("support")).alias("recall"),
        )
        .withColumn(
            "f1",
            F.when(
                (F.col("precision") + F.col("recall")) > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
            ).otherwise(F.lit(0.0)),
        )
    )
    sums = per_class.agg(
        F.sum("tp").alias("tp"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
        F.sum("support").alias("s"),
    )
    return sums.select(
        (F.col("tp") / F.col("s")).alias("accuracy"),
        (F.col("wp") / F.col("s")).alias("weighted_precision"),
        (F.col("wf") / F.col("s")).alias("weighted_f1"),
    )
