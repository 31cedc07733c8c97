"""The standard reports of a stored index, as one table of named counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlink.functions.authors import author_count, author_missing, orcid_count
from peerlink.functions.dois import non_empty
from peerlink.operators.index import one_row_per_review
from peerlink.operators.reports import index_summary
from peerlink.storage import Outputs

# Reports that list these items even where they count nothing.
FIXED_ITEMS = {"time_span_signs": ["negative", "positive"], "anonymity_split": ["known", "anonymous"]}


def _grouped(rows: DataFrame, reports: dict[str, str]) -> DataFrame:
    """Count ``rows`` by several columns in one pass: ``report, item, count``.

    ``reports`` gives the column of each report.  Rows where it is null are not in it.
    """
    columns = list(reports.values())
    counts = rows.groupingSets([[c] for c in columns], *columns).agg(F.count(F.lit(1)).alias("count"))
    # Only the column that a row is grouped by can have a value.
    item = F.coalesce(*[F.col(c) for c in columns])
    report = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(name)) for name, c in reports.items()])
    return counts.select(report.alias("report"), item.alias("item"), "count").filter(F.col("report").isNotNull())


def standard_reports(index: DataFrame, out: Outputs) -> DataFrame:
    """``report, item, count`` of the standard reports over the rows of ``index`` alone.

    ``index_summary`` counts citations, reviews and works.  The other reports are
    those of the jobs of the same names; their key, as text, is the item.  The
    index is read three times: for the summary, for all counts of distinct rows,
    and for all counts of reviews.
    """
    spark = index.sparkSession
    negative = F.coalesce(F.col("time_span").startswith("-"), F.lit(False))
    rows = index.distinct().select(
        F.col("cited_doi").alias("work"),
        F.when(negative, "negative").otherwise("positive").alias("sign"),
        F.when(negative & non_empty("cited_venue"), F.col("cited_venue")).alias("venue"),
    )
    by_row = {"reviews_per_work": "work", "time_span_signs": "sign", "negative_spans_by_venue": "venue"}
    reviews = one_row_per_review(index).select(
        F.when(author_missing("author_info"), "anonymous").otherwise("known").alias("status"),
        author_count("author_info").cast("string").alias("authors"),
        orcid_count("author_info").cast("string").alias("orcids"),
    )
    by_review = {"anonymity_split": "status", "author_count_distribution": "authors", "orcid_count_distribution": "orcids"}
    counts = out.save(_grouped(rows, by_row).unionByName(_grouped(reviews, by_review)), "counts")

    works = counts.filter(F.col("report") == "reviews_per_work")
    distribution = works.groupBy(F.col("count").cast("string").alias("item")).agg(F.count(F.lit(1)).alias("count"))
    names = ["citations", "reviews", "works"]
    summary = index_summary(index).select(F.inline(F.array(*[F.struct(F.lit(n).alias("item"), F.col(n).alias("count")) for n in names])))
    listed = [(report, item, 0) for report, items in FIXED_ITEMS.items() for item in items]
    nothing = spark.createDataFrame(listed, "report STRING, item STRING, count BIGINT")
    missing = nothing.join(counts.filter(F.col("report").isin(*FIXED_ITEMS)), ["report", "item"], "left_anti")
    return (
        counts.unionByName(missing)
        .unionByName(distribution.withColumn("report", F.lit("review_count_distribution")))
        .unionByName(summary.withColumn("report", F.lit("index_summary")))
    )
