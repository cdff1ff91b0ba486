"""Business and review report jobs over ``businesses``, ``reviews`` and ``reviewers``.

Jobs with a ``dest`` also write their rows there as tab-separated lines and fail
if it exists; see :func:`reportforge.sources.sinks.report`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reportforge.operators import reviews as ops
from reportforge.session import read_table
from reportforge.sources.sinks import report

# The reviewer name asked for by the per-name rating report when none is given.
DEFAULT_REVIEWER_NAME = "Paijeseij"


def business_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of rated reviews and mean stars for every reviewed business."""
    return ops.business_rating_stats(read_table(spark, base_dir, "reviews"))


def top_rated_businesses(spark: SparkSession, base_dir: str, k: int = 10, dest: str | None = None) -> DataFrame:
    """The ten businesses with the highest mean stars, no minimum review count."""
    rows = ops.top_rated(read_table(spark, base_dir, "reviews"), k)
    return report(rows, "top-rated-businesses", dest)


def bottom_rated_businesses(spark: SparkSession, base_dir: str, k: int = 10, dest: str | None = None) -> DataFrame:
    """The ten businesses with the lowest mean stars."""
    rows = ops.bottom_rated(read_table(spark, base_dir, "reviews"), k)
    return report(rows, "bottom-rated-businesses", dest)


def top_rated_business_details(spark: SparkSession, base_dir: str, k: int = 10, dest: str | None = None) -> DataFrame:
    """The ten best-rated businesses with their address and categories."""
    rows = ops.top_rated_with_details(
        read_table(spark, base_dir, "businesses"), read_table(spark, base_dir, "reviews"), k
    )
    return report(rows, "top-rated-business-details", dest)


def palo_alto_address_counts(
    spark: SparkSession, base_dir: str, text: str = "Palo Alto", dest: str | None = None
) -> DataFrame:
    """Listings per full address among addresses mentioning Palo Alto."""
    rows = ops.count_by_address(read_table(spark, base_dir, "businesses"), text)
    return report(rows, "palo-alto-address-counts", dest)


def ny_restaurant_addresses(
    spark: SparkSession, base_dir: str, state: str = "NY", category: str = "Restaurants", dest: str | None = None
) -> DataFrame:
    """Restaurants whose address holds the state token NY, once per token."""
    rows = ops.businesses_in_state(read_table(spark, base_dir, "businesses"), state, category)
    return report(rows, "ny-restaurant-addresses", dest)


def top_zip_codes(spark: SparkSession, base_dir: str, k: int = 20, dest: str | None = None) -> DataFrame:
    """The twenty most frequent five-character final address tokens."""
    rows = ops.top_zip_codes(read_table(spark, base_dir, "businesses"), k)
    return report(rows, "top-zip-codes", dest)


def name_average_rating(
    spark: SparkSession, base_dir: str, name: str = DEFAULT_REVIEWER_NAME
) -> DataFrame:
    """Mean stars over all reviews by reviewers carrying ``name``."""
    return ops.avg_rating_by_name(
        read_table(spark, base_dir, "reviewers"), read_table(spark, base_dir, "reviews"), name
    )


def stanford_reviews(spark: SparkSession, base_dir: str, text: str = "Stanford", dest: str | None = None) -> DataFrame:
    """Reviewer and stars of every review of a business whose address mentions Stanford."""
    rows = ops.reviews_for_location(
        read_table(spark, base_dir, "businesses"), read_table(spark, base_dir, "reviews"), text
    )
    return report(rows, "stanford-reviews", dest)


def top_reviewers(spark: SparkSession, base_dir: str, k: int = 10, dest: str | None = None) -> DataFrame:
    """The ten users with the most reviews, with their names."""
    rows = ops.top_reviewers(
        read_table(spark, base_dir, "reviewers"), read_table(spark, base_dir, "reviews"), k
    )
    return report(rows, "top-reviewers", dest)


def texas_review_counts(spark: SparkSession, base_dir: str, text: str = "TX", dest: str | None = None) -> DataFrame:
    """Review counts for each listing whose address mentions TX."""
    rows = ops.review_counts_for_location(
        read_table(spark, base_dir, "businesses"), read_table(spark, base_dir, "reviews"), text
    )
    return report(rows, "texas-review-counts", dest)


def business_reviewer_counts_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct reviewers per business."""
    return ops.distinct_reviewers_approx(read_table(spark, base_dir, "reviews"))


def review_star_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per star value of each business, beside its mean."""
    return ops.star_histogram(read_table(spark, base_dir, "reviews"))


def category_ratings(spark: SparkSession, base_dir: str, dest: str | None = None) -> DataFrame:
    """Reviewed businesses, reviews and mean stars per business category."""
    rows = ops.category_ratings(read_table(spark, base_dir, "businesses"), read_table(spark, base_dir, "reviews"))
    return report(rows, "category-ratings", dest)
