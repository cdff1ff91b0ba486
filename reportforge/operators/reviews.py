"""Business and review reports.

Inputs are the business directory (``business_id, full_address, categories``),
the reviews (``review_id, user_id, business_id, stars``) and the reviewer
directory (``user_id, name``).  Repeated listings and reviewer rows are kept on
purpose: an inner join multiplies them, exactly as the raw exports would.

Plan notes for large inputs:

* Every per-key statistic is a built-in aggregate, so a hot business or a
  prolific reviewer is pre-aggregated on the map side before the shuffle.
* Address filters run before any join; the filtered business side is then
  small enough for Spark's size-checked broadcast (adaptive execution measures
  it at run time), and otherwise a sort-merge join with skew splitting applies.
* Reviews are semi-joined to the matching business ids before aggregation, so
  only their reviews are shuffled, and repeated listings cannot inflate counts.
* Rankings use ``orderBy().limit()``, which plans as a per-partition top-k
  (TakeOrderedAndProject) rather than a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportforge.functions.text import space_pieces
from reportforge.operators.relational import filter_text, rating_stats, top_k


def business_rating_stats(reviews: DataFrame) -> DataFrame:
    """Number of rated reviews and mean stars for every reviewed business."""
    return rating_stats(reviews, "business_id", "stars").select(
        "business_id", "n", F.col("mean").alias("avg_stars")
    )


def top_rated(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the highest mean stars; ties by business id."""
    stats = business_rating_stats(reviews).select("business_id", "avg_stars")
    return top_k(stats, k, F.col("avg_stars").desc(), F.col("business_id").asc())


def bottom_rated(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the lowest mean stars; ties by business id."""
    stats = business_rating_stats(reviews).select("business_id", "avg_stars")
    return top_k(stats, k, F.col("avg_stars").asc(), F.col("business_id").asc())


def top_rated_with_details(businesses: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-rated businesses with address and categories.

    The limit applies after the join, so a listing repeated in the directory can
    take two of the ``k`` places.  The best ``k`` listed ids hold all of these places
    and are found by joining ids alone; only their addresses and categories are
    fetched.
    """
    stats = business_rating_stats(reviews).select("business_id", "avg_stars")
    listed = stats.join(businesses.select("business_id"), "business_id", "left_semi")
    best = top_k(listed, k, F.col("avg_stars").desc(), F.col("business_id").asc())
    # At most k rows, however large the tables are.
    joined = businesses.join(F.broadcast(best), "business_id").select("business_id", "full_address", "categories", "avg_stars")
    return top_k(
        joined,
        k,
        F.col("avg_stars").desc(),
        F.col("business_id").asc(),
        F.col("full_address").asc(),
        F.col("categories").asc(),
    )


def count_by_address(businesses: DataFrame, text: str = "Palo Alto") -> DataFrame:
    """Listings per exact full address, among addresses containing ``text``."""
    return (
        filter_text(businesses, "full_address", text)
        .groupBy("full_address")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def businesses_in_state(
    businesses: DataFrame, state: str = "NY", category: str = "Restaurants"
) -> DataFrame:
    """One row per address piece equal to ``state`` for businesses in ``category``.

    The address is cut at single spaces only, so ``SONY`` or ``NY,`` never match
    and an address holding the state twice is listed twice.
    """
    matching = filter_text(businesses, "categories", category)
    hits = matching.select(
        "business_id",
        "full_address",
        F.explode(F.filter(space_pieces(F.col("full_address")), lambda p: p == state)).alias("_piece"),
    )
    return hits.drop("_piece")


def top_zip_codes(businesses: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent final address tokens of exactly five code points."""
    last = F.try_element_at(space_pieces(F.col("full_address")), F.lit(-1))
    zips = businesses.select(last.alias("zip")).filter(F.length("zip") == 5)
    counts = zips.groupBy("zip").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, F.col("n").desc(), F.col("zip").asc())


def avg_rating_by_name(reviewers: DataFrame, reviews: DataFrame, name: str) -> DataFrame:
    """Mean stars pooled over all reviews by reviewers called exactly ``name``.

    A repeated reviewer row doubles that user's reviews, as an inner join does.
    No matching rated review gives no row.
    """
    named = reviewers.filter(F.col("name") == name).select("user_id", "name")
    joined = reviews.filter(F.col("stars").isNotNull()).join(named, "user_id", "inner")
    return joined.groupBy("name").agg(F.avg("stars").alias("avg_stars"))


def reviews_for_location(
    businesses: DataFrame, reviews: DataFrame, text: str = "Stanford"
) -> DataFrame:
    """(user_id, stars) for every pairing of a review with a listing whose address contains ``text``."""
    located = filter_text(businesses, "full_address", text).select("business_id")
    return reviews.join(located, "business_id", "inner").select("user_id", "stars")


def top_reviewers(reviewers: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most reviews, joined to their names.

    Counts are aggregated before the join; users without a directory row vanish
    and repeated directory rows repeat.
    """
    counts = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    joined = counts.join(reviewers.select("user_id", "name"), "user_id", "inner")
    return top_k(
        joined.select("user_id", "name", "n_reviews"),
        k,
        F.col("n_reviews").desc(),
        F.col("user_id").asc(),
        F.col("name").asc_nulls_first(),
    )


def review_counts_for_location(
    businesses: DataFrame, reviews: DataFrame, text: str = "TX"
) -> DataFrame:
    """Review count for each listing whose address contains ``text`` anywhere.

    Reviews are first semi-joined to the distinct matching ids, so only their
    reviews are aggregated; the per-business counts then join back to every
    matching listing (a listing repeated m times gives m rows).
    """
    located = filter_text(businesses, "full_address", text).select("business_id")
    relevant = reviews.join(located.distinct(), "business_id", "left_semi")
    counts = relevant.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    return located.join(counts, "business_id", "inner").select("business_id", "n_reviews")


def distinct_reviewers_approx(reviews: DataFrame, lg_registers: int = 12) -> DataFrame:
    """Approximate distinct reviewers per business, from a sketch of 2 ** ``lg_registers`` registers.

    The sketch is merged partially on the map side, so even a business holding
    a large share of all reviews costs one small sketch per task.
    """
    return reviews.groupBy("business_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(lg_registers))).alias("n_users_approx")
    )


def star_histogram(reviews: DataFrame) -> DataFrame:
    """(business_id, stars, n, avg_stars): reviews per star value, with the business's mean on each row.

    The window runs over one row per star value, never over single reviews.
    """
    counts = reviews.filter(F.col("stars").isNotNull()).groupBy("business_id", "stars").agg(F.count(F.lit(1)).alias("n"))
    business = Window.partitionBy("business_id")
    mean = F.sum(F.col("stars") * F.col("n")).over(business) / F.sum("n").over(business)
    return counts.withColumn("avg_stars", mean)


def category_names(categories: Column) -> Column:
    """Distinct names between the first ``(`` and the last ``)``, cut at commas, without spaces around them."""
    listed = F.regexp_extract(categories, r"(?s)\A[^(]*\((.*)\)", 1)
    names = F.transform(F.split(listed, ",", -1), lambda name: F.trim(name))
    return F.array_distinct(F.array_remove(names, ""))


def category_ratings(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """(category, n_businesses, n_reviews, avg_stars) over the rated reviews of each category's businesses.

    A review counts in full for every category of its business.  Reviews are
    summed per business before they meet the categories, so a much reviewed
    business is one row in the join.
    """
    named = businesses.select("business_id", F.explode(category_names(F.col("categories"))).alias("category")).distinct()
    totals = (
        reviews.filter(F.col("stars").isNotNull())
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("stars").alias("_stars"))
    )
    return (
        named.join(totals, "business_id")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("n_businesses"),
            F.sum("_n").alias("n_reviews"),
            (F.sum("_stars") / F.sum("_n")).alias("avg_stars"),
        )
    )


# Reference SQL (DuckDB dialect) for the reports above, over tables named
# businesses, reviews and reviewers.
BUSINESS_RATING_STATS_SQL = """
SELECT business_id, COUNT(stars) AS n, AVG(stars) AS avg_stars
FROM reviews WHERE stars IS NOT NULL GROUP BY business_id
"""

TOP_RATED_BUSINESSES_SQL = """
SELECT business_id, AVG(stars) AS avg_stars
FROM reviews WHERE stars IS NOT NULL GROUP BY business_id
ORDER BY avg_stars DESC, business_id ASC LIMIT 10
"""

BOTTOM_RATED_BUSINESSES_SQL = """
SELECT business_id, AVG(stars) AS avg_stars
FROM reviews WHERE stars IS NOT NULL GROUP BY business_id
ORDER BY avg_stars ASC, business_id ASC LIMIT 10
"""

TOP_RATED_BUSINESS_DETAILS_SQL = """
WITH s AS (SELECT business_id, AVG(stars) AS avg_stars
           FROM reviews WHERE stars IS NOT NULL GROUP BY business_id)
SELECT b.business_id, b.full_address, b.categories, s.avg_stars
FROM s JOIN businesses b ON b.business_id = s.business_id
ORDER BY s.avg_stars DESC, b.business_id, b.full_address, b.categories
LIMIT 10
"""

PALO_ALTO_ADDRESS_COUNTS_SQL = """
SELECT full_address, COUNT(*) AS n FROM businesses
WHERE strpos(full_address, 'Palo Alto') > 0 GROUP BY full_address
"""

NY_RESTAURANT_ADDRESSES_SQL = """
SELECT business_id, full_address
FROM (SELECT business_id, full_address,
             unnest(string_split(full_address, ' ')) AS piece
      FROM businesses WHERE strpos(categories, 'Restaurants') > 0) t
WHERE piece = 'NY'
"""

TOP_ZIP_CODES_SQL = """
WITH pieces AS (
  SELECT list_filter(string_split(full_address, ' '), lambda x: x <> '') AS p FROM businesses),
last AS (SELECT p[len(p)] AS zip FROM pieces WHERE len(p) > 0)
SELECT zip, COUNT(*) AS n FROM last WHERE length(zip) = 5
GROUP BY zip ORDER BY n DESC, zip ASC LIMIT 20
"""

NAME_AVERAGE_RATING_SQL = """
SELECT u.name, AVG(r.stars) AS avg_stars
FROM reviewers u JOIN reviews r ON r.user_id = u.user_id
WHERE u.name = 'Paijeseij' AND r.stars IS NOT NULL
GROUP BY u.name
"""

STANFORD_REVIEWS_SQL = """
SELECT r.user_id, r.stars
FROM businesses b JOIN reviews r ON r.business_id = b.business_id
WHERE strpos(b.full_address, 'Stanford') > 0
"""

TOP_REVIEWERS_SQL = """
WITH c AS (SELECT user_id, COUNT(*) AS n_reviews FROM reviews GROUP BY user_id)
SELECT c.user_id, u.name, c.n_reviews
FROM c JOIN reviewers u ON u.user_id = c.user_id
ORDER BY c.n_reviews DESC, c.user_id ASC, u.name ASC NULLS FIRST
LIMIT 10
"""

TEXAS_REVIEW_COUNTS_SQL = """
WITH c AS (SELECT business_id, COUNT(*) AS n_reviews FROM reviews GROUP BY business_id)
SELECT b.business_id, c.n_reviews
FROM businesses b JOIN c ON c.business_id = b.business_id
WHERE strpos(b.full_address, 'TX') > 0
"""

REVIEW_STAR_HISTOGRAM_SQL = """
SELECT business_id, stars, COUNT(*) AS n,
       SUM(SUM(stars)) OVER (PARTITION BY business_id) / SUM(COUNT(*)) OVER (PARTITION BY business_id) AS avg_stars
FROM reviews WHERE stars IS NOT NULL GROUP BY business_id, stars
"""

CATEGORY_RATINGS_SQL = r"""
WITH names AS (
  SELECT business_id, unnest(string_split(regexp_extract(categories, '(?s)^[^(]*\((.*)\)', 1), ',')) AS name
  FROM businesses),
named AS (SELECT DISTINCT business_id, trim(name, ' ') AS category FROM names WHERE trim(name, ' ') <> '')
SELECT category, COUNT(DISTINCT r.business_id) AS n_businesses, COUNT(*) AS n_reviews, AVG(r.stars) AS avg_stars
FROM named JOIN reviews r ON r.business_id = named.business_id
WHERE r.stars IS NOT NULL GROUP BY category
"""
