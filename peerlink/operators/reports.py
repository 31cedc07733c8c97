"""Reports over the index: headline figures, reviews per work, time spans, years, lags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlink.config import INVALID_DATES
from peerlink.functions.dois import non_empty
from peerlink.operators.ranking import top_n


def _share(part, whole):
    """``part / whole * 100`` as a double, null when ``whole`` is 0."""
    return (F.try_divide(part.cast("double"), whole.cast("double")) * 100).cast("double")


def index_summary(index: DataFrame) -> DataFrame:
    """Distinct OCIs, reviews and reviewed works, and reviews per work."""
    agg = index.agg(
        F.count_distinct("oci").alias("citations"),
        F.count_distinct("citing_doi").alias("reviews"),
        F.count_distinct("cited_doi").alias("works"),
    )
    return agg.select(
        "citations",
        "reviews",
        "works",
        F.try_divide(F.col("reviews").cast("double"), F.col("works").cast("double")).alias("ratio"),
    )


def reviews_per_work(index: DataFrame) -> DataFrame:
    """Index rows per reviewed work."""
    return index.groupBy("cited_doi").agg(F.count(F.lit(1)).alias("count"))


def single_review_works(per_work: DataFrame) -> DataFrame:
    """Works with exactly one index row."""
    return per_work.filter(F.col("count") == 1).select("cited_doi")


def review_threshold_share(per_work: DataFrame, k: int = 4) -> DataFrame:
    """Works with at least ``k`` index rows, all works, and the share."""
    agg = per_work.agg(
        F.count_if(F.col("count") >= k).cast("bigint").alias("works"),
        F.count(F.lit(1)).alias("all_works"),
    )
    return agg.select(F.lit(k).cast("bigint").alias("k"), "works", "all_works",
                      _share(F.col("works"), F.col("all_works")).alias("percent"))


def review_count_distribution(per_work: DataFrame) -> DataFrame:
    """Works per review count, with the mean count on every row.

    The distribution has one row per distinct count, so the mean is taken with a
    window over that small table.
    """
    dist = per_work.groupBy(F.col("count").alias("n")).agg(F.count(F.lit(1)).alias("works"))
    whole = Window.partitionBy()
    mean = F.sum(F.col("n") * F.col("works")).over(whole) / F.sum("works").over(whole)
    return dist.select("n", "works", mean.cast("double").alias("mean"))


def top_reviewed_works(per_work: DataFrame, n: int = 10) -> DataFrame:
    return top_n(per_work, n, [F.desc("count"), F.asc("cited_doi")], ["cited_doi", "count"])


def _negative(index: DataFrame):
    return F.coalesce(F.col("time_span").startswith("-"), F.lit(False))


def time_span_signs(index: DataFrame) -> DataFrame:
    """Rows whose review predates the work (``negative``) against all others (``positive``)."""
    agg = index.agg(
        F.count_if(_negative(index)).cast("bigint").alias("negative"),
        F.count(F.lit(1)).alias("all"),
    )
    rows = agg.select(
        F.explode(
            F.array(
                F.struct(F.lit("negative").alias("sign"), F.col("negative").alias("count")),
                F.struct(F.lit("positive").alias("sign"), (F.col("all") - F.col("negative")).alias("count")),
            )
        ).alias("r"),
        "all",
    )
    return rows.select("r.sign", "r.count", _share(F.col("r.count"), F.col("all")).alias("percent"))


def negative_spans_by_venue(index: DataFrame) -> DataFrame:
    """Negative spans per venue; rows without a venue are left out."""
    return (
        index.filter(_negative(index) & non_empty("cited_venue"))
        .groupBy("cited_venue")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_negative_span_venues(by_venue: DataFrame, n: int = 10) -> DataFrame:
    return top_n(by_venue, n, [F.desc("count"), F.asc("cited_venue")], ["cited_venue", "count"])


def invalid_time_spans(index: DataFrame) -> DataFrame:
    """Rows whose time span could not be computed."""
    return index.filter(F.col("time_span") == INVALID_DATES).select(
        "oci", "citing_doi", "cited_doi", "citing_date", "cited_date"
    )


# A round marker: '.r' and a number, with text before it and no letter or digit after it.  The last one counts.
_ROUND = r"(?s)^(.+)\.r([0-9]+)([^a-z0-9].*)?$"


def review_rounds(index: DataFrame) -> DataFrame:
    """Per reviewed work and series of reviews: distinct reviews and distinct rounds.

    Review DOIs that differ only in a round marker such as ``.r2`` are a series, named
    by the text before it; case does not matter.  Reviews without a marker share the series ``''`` with 0 rounds.
    """
    reviews = index.select("cited_doi", F.lower("citing_doi").alias("_review")).distinct()
    number = F.when(F.col("_review").rlike(_ROUND), F.ltrim(F.regexp_extract("_review", _ROUND, 2), F.lit("0")))
    series = reviews.select("cited_doi", F.regexp_extract("_review", _ROUND, 1).alias("series"), number.alias("_round"))
    return series.groupBy("cited_doi", "series").agg(F.count(F.lit(1)).alias("reviews"), F.count_distinct("_round").alias("rounds"))


def reviews_per_year(index: DataFrame) -> DataFrame:
    """Rows, distinct reviews and distinct works per year of review creation."""
    head = F.substring("citing_date", 1, 4)
    year = F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))
    return index.groupBy(year.alias("year")).agg(
        F.count(F.lit(1)).alias("citations"),
        F.count_distinct("citing_doi").alias("reviews"),
        F.count_distinct("cited_doi").alias("works"),
    )


def _full_date(c):
    return F.when(F.col(c).rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(F.col(c), "yyyy-MM-dd"))


def review_lags(index: DataFrame) -> DataFrame:
    """``(cited_venue, lag)`` for rows with two valid full dates; lag in days, null venue as ``''``."""
    a, b = _full_date("citing_date"), _full_date("cited_date")
    return index.select(
        F.coalesce(F.col("cited_venue"), F.lit("")).alias("cited_venue"),
        F.datediff(a, b).alias("lag"),
    ).filter(F.col("lag").isNotNull())


def review_lag_by_venue(index: DataFrame) -> DataFrame:
    """Per venue: pairs, exact median lag and pairs with a negative lag.

    The exact median keeps a value-to-count map per venue, bounded by the range
    of day differences rather than by the number of rows, and merges map-side.
    """
    return review_lags(index).groupBy("cited_venue").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.median("lag").cast("double").alias("median_days"),
        F.count_if(F.col("lag") < 0).cast("bigint").alias("negative"),
    )


def approx_review_lag_quantiles(index: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per venue: exact pair count and sketched 50th and 90th percentile lags.

    ``percentile_approx`` keeps a bounded quantile sketch per venue, merged
    map-side.  Its rank error is at most ``1 / accuracy`` of the pairs: the
    default is ten times finer than a 1% rank tolerance, and a venue with fewer
    than 100 pairs is answered exactly.  A larger ``accuracy`` costs sketch
    memory per venue.
    """
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return review_lags(index).groupBy("cited_venue").agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q")).select(
        "cited_venue", "pairs", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90")
    )


def approx_distinct_reviews_per_venue(index: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Per venue, a HyperLogLog estimate of its distinct reviews, exact for small venues.

    Venues whose estimate is at most ``exact_below`` plus a wide error margin are
    recounted exactly; only their (venue, review) pairs are shuffled, and they are
    bounded by that margin per venue.
    """
    rows = index.select(F.coalesce(F.col("cited_venue"), F.lit("")).alias("cited_venue"), "citing_doi")
    est = rows.groupBy("cited_venue").agg(F.approx_count_distinct("citing_doi", rsd).alias("_est"))
    margin = int(exact_below * (1 + 10 * rsd)) + 10
    small = est.filter(F.col("_est") <= margin).select("cited_venue")
    exact = (
        rows.join(small, "cited_venue", "left_semi")
        .groupBy("cited_venue")
        .agg(F.count_distinct("citing_doi").alias("_exact"))
    )
    return est.join(exact, "cited_venue", "left").select(
        "cited_venue", F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias("estimate")
    )


def reviews_per_month(index: DataFrame) -> DataFrame:
    """Rows and distinct reviews per month of review creation (``YYYY-MM``; null when the date has no month)."""
    head = F.substring("citing_date", 1, 7)
    month = F.when(head.rlike("^[0-9]{4}-[0-9]{2}$"), head)
    return index.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("citations"),
        F.count_distinct("citing_doi").alias("reviews"),
    )
