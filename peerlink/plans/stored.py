"""Reports that start from a stored index and need neither records nor codebook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlink.operators.standard_reports import standard_reports
from peerlink.plans import authors, index
from peerlink.storage import Outputs


def reports_from_index(spark: SparkSession, index_path: str, out_dir: str | None = None) -> DataFrame:
    """The standard reports of the index stored at ``index_path``, written as table ``reports``."""
    out = Outputs(spark, out_dir, "reports_from_index")
    return out.save(standard_reports(spark.read.parquet(index_path), out), "reports")


def stored_index_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the index once, store it, and report from what is stored.

    ``out_dir`` gets the tables ``index`` and ``reports``.  :func:`reports_from_index`
    gives the same reports from that index at any later time.
    """
    out = Outputs(spark, out_dir, "stored_index_reports")
    index.review_index(spark, data_dir, out.root)
    return reports_from_index(spark, out.path("index"), out.root)


def _report_sql(report: str, item: str, count: str, sql: str) -> str:
    return f"SELECT '{report}' AS report, CAST({item} AS VARCHAR) AS item, CAST({count} AS BIGINT) AS count FROM ({sql})"


# SQL (DuckDB) stating the reports: those of the single jobs, one below the other.
STORED_INDEX_REPORTS_SQL = "\nUNION ALL\n".join(
    [_report_sql("index_summary", f"'{c}'", c, index.INDEX_SUMMARY_SQL) for c in ("citations", "reviews", "works")]
    + [
        _report_sql("reviews_per_work", "cited_doi", "count", index.REVIEWS_PER_WORK_SQL),
        _report_sql("time_span_signs", "sign", "count", index.TIME_SPAN_SIGNS_SQL),
        _report_sql("negative_spans_by_venue", "cited_venue", "count", index.NEGATIVE_SPANS_BY_VENUE_SQL),
        _report_sql("review_count_distribution", "n", "works", index.REVIEW_COUNT_DISTRIBUTION_SQL),
        _report_sql("anonymity_split", "status", "count", authors.ANONYMITY_SPLIT_SQL),
        _report_sql("author_count_distribution", "authors", "reviews", authors.AUTHOR_COUNT_DISTRIBUTION_SQL),
        _report_sql("orcid_count_distribution", "orcids", "reviews", authors.ORCID_COUNT_DISTRIBUTION_SQL),
    ]
)
