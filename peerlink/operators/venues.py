"""Venue reports: rows per venue and ISSN pair, top venues, venues without ISSN, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlink.functions.dois import non_empty
from peerlink.functions.venues import issn_part, venue_label
from peerlink.operators.ranking import global_rank, top_n

VENUE_COUNT_COLUMNS = ["issn1", "issn2", "cited_venue", "count"]


def venue_counts(index: DataFrame) -> DataFrame:
    """Rows per (issn1, issn2, cited_venue).

    issn1 is the first comma-separated part of ``cited_issn`` ('' when missing),
    issn2 the second with its spaces trimmed (null without a comma); a null
    venue counts as ''.  One partial and one final aggregate.
    """
    keyed = index.select(
        issn_part("cited_issn", 0).alias("issn1"),
        issn_part("cited_issn", 1).alias("issn2"),
        F.coalesce(F.col("cited_venue"), F.lit("")).alias("cited_venue"),
    )
    return keyed.groupBy("issn1", "issn2", "cited_venue").agg(F.count(F.lit(1)).alias("count"))


def top_venues(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` venue rows with the most index rows; ties by the key columns, nulls first."""
    order = [F.desc("count"), F.asc_nulls_first("issn1"), F.asc_nulls_first("issn2"), F.asc_nulls_first("cited_venue")]
    return top_n(counts, n, order, VENUE_COUNT_COLUMNS)


def venues_without_issn(counts: DataFrame) -> DataFrame:
    """Titled venues with neither ISSN, ranked by rows; ties by title."""
    kept = counts.filter((F.col("issn1") == "") & F.col("issn2").isNull() & (F.col("cited_venue") != ""))
    return global_rank(kept, [F.desc("count"), F.asc("cited_venue")], ["cited_venue", "count"])


def venue_labels(counts: DataFrame) -> DataFrame:
    """Every venue row with a printable label: the title, or 'None' when it is empty."""
    return counts.select(*VENUE_COUNT_COLUMNS, venue_label("cited_venue").alias("label"))


def restrict_to_venues(index: DataFrame, venues: list[str | None]) -> DataFrame:
    """Index rows whose venue equals a listed title exactly; a null entry matches a null title.

    The list is a parameter of bounded length, so this is a filter in the scan
    stage rather than a join.
    """
    titles = [v for v in venues if v is not None]
    cond = F.col("cited_venue").isin(titles) if titles else F.lit(False)
    if any(v is None for v in venues):
        cond = cond | F.col("cited_venue").isNull()
    return index.filter(cond)


def work_venue_counts(index: DataFrame) -> DataFrame:
    """Rows per (work, venue), leaving out rows without a venue."""
    return (
        index.filter(non_empty("cited_venue"))
        .groupBy("cited_doi", "cited_venue")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def venues_in_index(venue_rows: DataFrame, index: DataFrame) -> DataFrame:
    """Venue rows whose ``cited_venue`` occurs in the index; a null title matches a null title."""
    titles = index.select(F.col("cited_venue").alias("_v")).distinct()
    return venue_rows.join(titles, venue_rows["cited_venue"].eqNullSafe(titles["_v"]), "left_semi")
