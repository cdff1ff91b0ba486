"""Mixing sources to target weights with hash thresholds.

Each source gets a token budget.  Whole passes over a source are taken as
often as they fit, and the rest of the budget is filled by the documents whose
hash lies below a threshold.  The threshold comes from token sums by source and
hash bucket: the bucket in which the budget runs out is split into finer
buckets, and only that one.  The document at which it runs out is taken if the
sum then ends nearer to the budget.  The documents are then filtered by
comparison, so nothing is sorted and a larger budget always keeps what a smaller
one took.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportforge.llm.words import stored, text_or_empty, word_count

# Weights dealt to the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
# Share of all words that the mix holds, and the most often that a document may occur in it.
MIX_SHARE = 1.5
MAX_REPEATS = 2
# Hash bits resolved by each of the nested histograms.
LEVEL_BITS = (10, 10, 10)


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE, repeats: float = MAX_REPEATS
) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size)``, one row per source.

    Budgets are proportional to the weights and stop at ``repeats`` times the
    source's size; what is cut off goes to the other sources by weight until no
    budget is above its limit.  That is the level ``x`` at which the budgets
    ``min(limit, weight * x)`` add up to the whole mix: sources are ordered by
    the level at which they fill, and running sums tell which of them do.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    deal = F.array(*[F.lit(float(w)) for w in weights])
    weighted = (
        sizes.withColumn("_w", F.get(deal, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
        .withColumn("_limit", repeats * F.col("source_size"))
        .withColumn("_fills", F.col("_limit") / F.col("_w"))
    )
    before = Window.orderBy("_fills", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = (share * F.sum("source_size").over(whole) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / (
        F.sum("_w").over(whole) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))
    )
    # The level holds from the first source that it doesn't fill.
    levelled = weighted.withColumn("_level", level)
    open_level = F.min(F.when(F.col("_level") < F.col("_fills"), F.struct("_fills", "_level"))).over(whole)["_level"]
    target = F.least(F.col("_limit"), F.coalesce(F.col("_w") * open_level, F.col("_limit")))
    return levelled.select("source", "source_size", target.cast("double").alias("target"))


def _bits(key: Column, skip: int, take: int) -> Column:
    return F.shiftrightunsigned(F.shiftleft(key, skip), 64 - take)


def hash_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``passes`` and ``threshold`` to ``targets``.

    ``sized`` has ``source, size, key`` (a 64-bit hash).  A document is taken
    ``passes`` times, and once more if the top bits of its key are below
    ``threshold``.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("passes", passes.cast("int")).select(
        "*",
        (F.col("target") - F.col("passes") * F.col("source_size")).alias("_left"),
        F.lit(0).cast("long").alias("threshold"),
    )
    skip = 0
    for take in LEVEL_BITS:
        # One row per source and bucket, however many documents there are.
        inside = sized.join(
            state.select(F.col("source").alias("_s"), F.col("threshold").alias("_prefix")),
            F.col("source").eqNullSafe(F.col("_s")),
        )
        if skip:
            inside = inside.filter(_bits(F.col("key"), 0, skip) == F.col("_prefix"))
        sums = inside.groupBy("_s", _bits(F.col("key"), skip, take).alias("_bucket")).agg(F.sum("size").alias("_sum"))
        running = Window.partitionBy("_s").orderBy("_bucket")
        edge = (
            sums.withColumn("_until", F.sum("_sum").over(running))
            .join(state.select(F.col("source").alias("_t"), "_left"), F.col("_s").eqNullSafe(F.col("_t")))
            .withColumn("_fits", F.col("_until") <= F.col("_left"))
            .groupBy("_s")
            .agg(
                F.max(F.when(F.col("_fits"), F.col("_bucket"))).alias("_full"),
                F.max(F.when(F.col("_fits"), F.col("_until"))).alias("_spent"),
                F.min(F.when(~F.col("_fits"), F.struct("_bucket", "_sum"))).alias("_next"),
            )
        )
        # The first bucket with documents that doesn't fit whole is refined by the next bits.
        state = stored(
            state.join(edge, F.col("source").eqNullSafe(F.col("_s")), "left").select(
                "source",
                "source_size",
                "target",
                "passes",
                (F.col("_left") - F.coalesce("_spent", F.lit(0))).alias("_left"),
                (F.shiftleft("threshold", take) + F.coalesce("_next._bucket", F.col("_full") + 1, F.lit(0))).alias("threshold"),
                F.col("_next._sum").alias("_edge"),
            ),
            "mix-thresholds",
        )
        skip += take
    nearer = F.coalesce(2 * F.col("_left") > F.col("_edge"), F.lit(False))
    return state.withColumn("threshold", F.col("threshold") + nearer.cast("int")).drop("_left", "_edge")


def mix_key() -> Column:
    """The hash that decides which documents a partial pass takes."""
    return F.xxhash64(F.lit("mix"), "doc_id", text_or_empty("text"))


def _limits(docs: DataFrame, weights: Sequence[float], share: float, repeats: float) -> tuple[DataFrame, DataFrame]:
    """Size and key of each document, and the limits of each source."""
    sized = stored(
        docs.select("doc_id", "source", mix_key().alias("key"), word_count(text_or_empty("text")).alias("size")),
        "mix-sizes",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    limits = hash_thresholds(sized, stored(source_targets(sizes, weights, share, repeats), "mix-targets"))
    return sized, limits.withColumnRenamed("source", "_source")


def _copies(key: Column) -> Column:
    return F.col("passes") + (_bits(key, 0, sum(LEVEL_BITS)) < F.col("threshold")).cast("int")


def mix_documents(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE, repeats: int = MAX_REPEATS
) -> DataFrame:
    """Decide how often the mix takes each row of ``docs(doc_id, text, source)``.

    Returns ``doc_id, source, key, size`` (words), ``source_size``, ``target``
    and ``copies`` (0 to ``repeats``).  A null text has size 0, a null source is
    a source of its own, and rows that are equal in id and text are taken
    together.  Other columns are ignored; an empty table gives an empty result.
    A rerun takes the same documents.
    """
    sized, limits = _limits(docs, weights, share, repeats)
    return sized.join(limits, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "key", "size", "source_size", "target", _copies(F.col("key")).alias("copies")
    )


def take_mix(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE, repeats: int = MAX_REPEATS
) -> DataFrame:
    """The rows of ``docs``, with all their columns, as often as :func:`mix_documents` takes them."""
    _, limits = _limits(docs, weights, share, repeats)
    row = F.struct(*docs.columns).alias("_row")
    taken = docs.select(row, F.col("source").alias("_of"), mix_key().alias("_key")).join(
        limits, F.col("_of").eqNullSafe(F.col("_source"))
    )
    copies = F.array_repeat(F.lit(0), _copies(F.col("_key")).cast("int"))
    return taken.withColumn("_copy", F.explode(copies)).select("_row.*")
