"""Jobs that build, publish and report on the citation index.

The index is review edges inner-joined to work rows on the normalised reviewed
DOI, with provenance and the time span from work to review.  Reports run over
its distinct rows.  Aggregates that are unchanged by repeated rows (minimum per
key, distinct counts) skip the extra deduplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlink.config import DEFAULT_PROV_AGENT, DEFAULT_PROV_DATE, DEFAULT_SOURCE
from peerlink.functions.dois import normalize_doi
from peerlink.operators import index as ix
from peerlink.operators import reports as rp
from peerlink.operators.extract import REVIEW_TYPE
from peerlink.plans.build import INDEX_CTES, IndexBuild
from peerlink.storage import Outputs


def _build(spark: SparkSession, data_dir: str, prov_agent: str, source: str, prov_date: str) -> IndexBuild:
    return IndexBuild.from_tables(spark, data_dir, prov_agent=prov_agent, source=source, prov_date=prov_date)


def review_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prov_agent: str = DEFAULT_PROV_AGENT,
    source: str = DEFAULT_SOURCE,
    prov_date: str = DEFAULT_PROV_DATE,
) -> DataFrame:
    """The citation index; writes it as a table and returns the stored rows."""
    build = _build(spark, data_dir, prov_agent, source, prov_date)
    return Outputs(spark, out_dir, "review_index").save(build.index, "index")


def split_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prov_agent: str = DEFAULT_PROV_AGENT,
    source: str = DEFAULT_SOURCE,
    prov_date: str = DEFAULT_PROV_DATE,
) -> DataFrame:
    """Writes the citation, provenance and venue tables of the index; returns the citation table.

    The index is stored once and the three projections read it back, so the
    edges, works and join are computed a single time.
    """
    out = Outputs(spark, out_dir, "split_index")
    index = out.save(_build(spark, data_dir, prov_agent, source, prov_date).index, "index")
    tables = {name: out.save(df, name) for name, df in ix.split_index(index).items()}
    return tables["citation"]


def distinct_index(spark: SparkSession, data_dir: str, prov_date: str = DEFAULT_PROV_DATE) -> DataFrame:
    """The index without fully identical rows: the basis of the index reports."""
    return _build(spark, data_dir, DEFAULT_PROV_AGENT, DEFAULT_SOURCE, prov_date).distinct_index


def one_row_per_review(spark: SparkSession, data_dir: str, prov_date: str = DEFAULT_PROV_DATE) -> DataFrame:
    """The smallest index row of each review.  The minimum ignores repeats, so no distinct is needed."""
    return ix.one_row_per_review(_build(spark, data_dir, DEFAULT_PROV_AGENT, DEFAULT_SOURCE, prov_date).index)


def duplicated_ocis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct index row whose OCI occurs on more than one row, for inspection."""
    return ix.duplicated_ocis(IndexBuild.from_tables(spark, data_dir).distinct_index)


def invalid_time_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct index rows whose time span could not be computed."""
    return rp.invalid_time_spans(IndexBuild.from_tables(spark, data_dir).distinct_index)


def unmatched_review_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges whose normalised target matches no work, with that target."""
    build = IndexBuild.from_tables(spark, data_dir)
    return ix.unmatched_edges(build.edges, build.works)


def reviews_of_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges whose normalised target is the normalised DOI of a peer-review record."""
    build = IndexBuild.from_tables(spark, data_dir)
    reviews = build.records.filter(F.col("type") == REVIEW_TYPE).select(normalize_doi("doi").alias("_target"))
    return (
        build.edges.withColumn("_target", normalize_doi("cited_doi"))
        .join(reviews, "_target", "left_semi")
        .select("oci", "citing_doi", "cited_doi")
    )


def index_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations, reviews, reviewed works and reviews per work, as one row."""
    return rp.index_summary(IndexBuild.from_tables(spark, data_dir).matched)


def _per_work(spark: SparkSession, data_dir: str) -> DataFrame:
    build = IndexBuild.from_tables(spark, data_dir)
    return ix.count_index_rows(build.edges, build.works)


def reviews_per_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct index rows per reviewed work."""
    return _per_work(spark, data_dir)


def single_review_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed works with exactly one distinct index row."""
    return rp.single_review_works(_per_work(spark, data_dir))


def review_threshold_share(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Works with at least ``k`` index rows and their share of all works."""
    return rp.review_threshold_share(_per_work(spark, data_dir), k)


def review_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works per number of index rows, with the mean on every row."""
    return rp.review_count_distribution(_per_work(spark, data_dir))


def top_reviewed_works(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` works with the most index rows, ties by DOI."""
    return rp.top_reviewed_works(_per_work(spark, data_dir), n)


def time_span_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index rows whose review predates the work, against all others."""
    return rp.time_span_signs(IndexBuild.from_tables(spark, data_dir).distinct_index)


def negative_spans_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per titled venue, index rows whose review predates the reviewed work."""
    return rp.negative_spans_by_venue(IndexBuild.from_tables(spark, data_dir).distinct_index)


def top_negative_span_venues(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` venues with the most reviews that predate the reviewed work."""
    return rp.top_negative_span_venues(negative_spans_by_venue(spark, data_dir), n)


def reviews_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index rows, distinct reviews and distinct works per year of review creation."""
    return rp.reviews_per_year(IndexBuild.from_tables(spark, data_dir).distinct_index)


def review_rounds_per_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rounds of review each work went through, from the round markers in the reviews' DOIs."""
    return rp.review_rounds(IndexBuild.from_tables(spark, data_dir).matched)


def reviews_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index rows and distinct reviews per month of review creation: the index's growth over time."""
    return rp.reviews_per_month(IndexBuild.from_tables(spark, data_dir).distinct_index)


def review_lag_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue, pairs of full dates, exact median days from work to review, and negative lags."""
    return rp.review_lag_by_venue(IndexBuild.from_tables(spark, data_dir).distinct_index)


def approx_review_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1_000) -> DataFrame:
    """Per venue, sketched median and 90th percentile of the review lag in days."""
    return rp.approx_review_lag_quantiles(IndexBuild.from_tables(spark, data_dir).distinct_index, accuracy)


def approx_distinct_reviews_per_venue(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct counts ignore repeated rows, so the index is used without a distinct."""
    return rp.approx_distinct_reviews_per_venue(IndexBuild.from_tables(spark, data_dir).matched, rsd)


# SQL (DuckDB) stating the results of the jobs above, for tests.
_NORM = "lower(trim({}, chr(10) || '.'))"
_PCT = "CAST(100.0 * ({}) / NULLIF({}, 0) AS DOUBLE)"
REVIEW_INDEX_SQL = INDEX_CTES + "SELECT * FROM idx"
SPLIT_INDEX_SQL = INDEX_CTES + """
SELECT oci, citing_doi, cited_doi, citing_date, citing_url, author_info, cited_url, cited_date, time_span FROM idx"""
DISTINCT_INDEX_SQL = INDEX_CTES + "SELECT * FROM dindex"
ONE_ROW_PER_REVIEW_SQL = INDEX_CTES + """
SELECT DISTINCT ON (citing_doi) * FROM dindex
ORDER BY citing_doi, oci NULLS FIRST, cited_doi NULLS FIRST, citing_date NULLS FIRST, citing_url NULLS FIRST,
         author_info NULLS FIRST, cited_url NULLS FIRST, cited_issn NULLS FIRST, cited_venue NULLS FIRST,
         cited_date NULLS FIRST, prov_agent NULLS FIRST, source NULLS FIRST, prov_date NULLS FIRST,
         time_span NULLS FIRST"""
DUPLICATED_OCIS_SQL = INDEX_CTES + """
SELECT * FROM dindex WHERE oci IN (SELECT oci FROM dindex GROUP BY oci HAVING count(*) > 1)"""
INVALID_TIME_SPANS_SQL = INDEX_CTES + """
SELECT oci, citing_doi, cited_doi, citing_date, cited_date FROM dindex WHERE time_span = 'Invalid dates'"""
UNMATCHED_REVIEW_EDGES_SQL = INDEX_CTES + f"""
SELECT e.*, {_NORM.format("e.cited_doi")} AS target FROM edges e
WHERE {_NORM.format("e.cited_doi")} NOT IN (SELECT {_NORM.format("cited_doi")} FROM works)"""
REVIEWS_OF_REVIEWS_SQL = INDEX_CTES + f"""
SELECT oci, citing_doi, cited_doi FROM edges
WHERE {_NORM.format("cited_doi")} IN (SELECT {_NORM.format("doi")} FROM dump_records WHERE type = 'peer-review')"""
INDEX_SUMMARY_SQL = INDEX_CTES + """
SELECT count(DISTINCT oci) AS citations, count(DISTINCT citing_doi) AS reviews, count(DISTINCT cited_doi) AS works,
       CAST(count(DISTINCT citing_doi) AS DOUBLE) / NULLIF(count(DISTINCT cited_doi), 0) AS ratio
FROM dindex"""
_PER_WORK = INDEX_CTES + ", per_work AS (SELECT cited_doi, count(*) AS count FROM dindex GROUP BY cited_doi)\n"
REVIEWS_PER_WORK_SQL = _PER_WORK + "SELECT * FROM per_work"
SINGLE_REVIEW_WORKS_SQL = _PER_WORK + "SELECT cited_doi FROM per_work WHERE count = 1"
REVIEW_THRESHOLD_SHARE_SQL = _PER_WORK + f"""
SELECT CAST(4 AS BIGINT) AS k, CAST(count_if(count >= 4) AS BIGINT) AS works, count(*) AS all_works,
       {_PCT.format("count_if(count >= 4)", "count(*)")} AS percent
FROM per_work"""
REVIEW_COUNT_DISTRIBUTION_SQL = _PER_WORK + """
SELECT n, works, CAST(sum(n * works) OVER () AS DOUBLE) / sum(works) OVER () AS mean
FROM (SELECT count AS n, count(*) AS works FROM per_work GROUP BY count)"""
TOP_REVIEWED_WORKS_SQL = _PER_WORK + """
SELECT row_number() OVER (ORDER BY count DESC, cited_doi) AS rank, cited_doi, count
FROM per_work ORDER BY count DESC, cited_doi LIMIT 10"""
TIME_SPAN_SIGNS_SQL = INDEX_CTES + f"""
, s AS (SELECT count_if(starts_with(time_span, '-')) AS neg, count(*) AS n FROM dindex)
SELECT 'negative' AS sign, CAST(neg AS BIGINT) AS count, {_PCT.format("neg", "n")} AS percent FROM s
UNION ALL
SELECT 'positive', CAST(n - neg AS BIGINT), {_PCT.format("n - neg", "n")} FROM s"""
_NEGATIVE = INDEX_CTES + """
, neg AS (SELECT cited_venue, count(*) AS count FROM dindex
          WHERE starts_with(time_span, '-') AND cited_venue IS NOT NULL AND cited_venue <> ''
          GROUP BY cited_venue)
"""
NEGATIVE_SPANS_BY_VENUE_SQL = _NEGATIVE + "SELECT * FROM neg"
TOP_NEGATIVE_SPAN_VENUES_SQL = _NEGATIVE + """
SELECT row_number() OVER (ORDER BY count DESC, cited_venue) AS rank, cited_venue, count
FROM neg ORDER BY count DESC, cited_venue LIMIT 10"""
REVIEWS_PER_YEAR_SQL = INDEX_CTES + """
SELECT CASE WHEN regexp_full_match(substr(citing_date, 1, 4), '[0-9]{4}') THEN CAST(substr(citing_date, 1, 4) AS INTEGER) END
         AS year,
       count(*) AS citations, count(DISTINCT citing_doi) AS reviews, count(DISTINCT cited_doi) AS works
FROM dindex GROUP BY 1"""
_LAGS = INDEX_CTES + """
, lags AS (
  SELECT coalesce(cited_venue, '') AS cited_venue,
         datediff('day', CAST(cited_date AS DATE), CAST(citing_date AS DATE)) AS lag
  FROM dindex
  WHERE regexp_full_match(citing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(citing_date AS DATE) IS NOT NULL
    AND regexp_full_match(cited_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(cited_date AS DATE) IS NOT NULL)
"""
REVIEW_LAG_BY_VENUE_SQL = _LAGS + """
SELECT cited_venue, count(*) AS pairs, CAST(median(lag) AS DOUBLE) AS median_days,
       CAST(count_if(lag < 0) AS BIGINT) AS negative
FROM lags GROUP BY cited_venue"""
REVIEWS_PER_MONTH_SQL = INDEX_CTES + """
SELECT CASE WHEN regexp_full_match(substr(citing_date, 1, 7), '[0-9]{4}-[0-9]{2}') THEN substr(citing_date, 1, 7) END
         AS month,
       count(*) AS citations, count(DISTINCT citing_doi) AS reviews
FROM dindex GROUP BY 1"""
_MARKER = r"(?s)^(.+)\.r([0-9]+)([^a-z0-9].*)?$"
REVIEW_ROUNDS_PER_WORK_SQL = INDEX_CTES + f"""
, reviews AS (SELECT DISTINCT cited_doi, lower(citing_doi) AS review FROM dindex)
SELECT cited_doi, regexp_extract(review, '{_MARKER}', 1) AS series, count(*) AS reviews,
       count(DISTINCT CASE WHEN regexp_matches(review, '{_MARKER}') THEN ltrim(regexp_extract(review, '{_MARKER}', 2), '0') END) AS rounds
FROM reviews GROUP BY ALL"""
