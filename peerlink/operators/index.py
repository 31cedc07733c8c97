"""The citation index: edges joined to works, with provenance and time spans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlink.config import DEFAULT_PROV_AGENT, DEFAULT_PROV_DATE, DEFAULT_SOURCE
from peerlink.functions.dates import with_time_span as _with_span
from peerlink.functions.dois import normalize_doi
from peerlink.operators.extract import EDGE_COLUMNS, WORK_COLUMNS, smallest_row_per_key

PROVENANCE_COLUMNS = ["prov_agent", "source", "prov_date"]
INDEX_COLUMNS = EDGE_COLUMNS + WORK_COLUMNS[1:] + PROVENANCE_COLUMNS + ["time_span"]

CITATION_COLUMNS = [
    "oci", "citing_doi", "cited_doi", "citing_date", "citing_url", "author_info",
    "cited_url", "cited_date", "time_span",
]
PROVENANCE_TABLE_COLUMNS = ["oci", "author_info", "prov_agent", "source", "prov_date"]
VENUE_TABLE_COLUMNS = ["cited_doi", "author_info", "cited_issn", "cited_venue"]


def require_key(key: str, **frames: DataFrame) -> None:
    """Raise unless every frame has column ``key``; reads only the schemas."""
    for name, df in frames.items():
        if key not in df.columns:
            raise ValueError(f"column {key} is missing from {name}")


def join_reviews_to_works(edges: DataFrame, works: DataFrame, key: str = "cited_doi") -> DataFrame:
    """Inner-join edges to works on the normalised reviewed DOI.

    Unmatched edges vanish, and a work present k times gives k rows.  Both sides
    are shuffled on the key; hot works are split by adaptive skew-join handling.
    """
    require_key(key, edges=edges, works=works)
    e = edges.withColumn(key, normalize_doi(key))
    w = works.withColumn(key, normalize_doi(key))
    return e.join(w, key, "inner").select(*EDGE_COLUMNS, *WORK_COLUMNS[1:])


def count_index_rows(edges: DataFrame, works: DataFrame, *by: str) -> DataFrame:
    """Distinct index rows per reviewed work, and per its columns ``by``, without making them.

    An index row is an edge with a distinct work row, so their number is a product.
    Both sides are counted first, and the join sees one row of each per work,
    however many reviews it has.  ``edges`` must be unique by OCI.
    """
    reviews = edges.groupBy(normalize_doi("cited_doi").alias("cited_doi")).agg(F.count(F.lit(1)).alias("_edges"))
    rows = works.withColumn("cited_doi", normalize_doi("cited_doi")).distinct()
    rows = rows.groupBy("cited_doi", *by).agg(F.count(F.lit(1)).alias("_works"))
    return reviews.join(rows, "cited_doi").select("cited_doi", *by, (F.col("_edges") * F.col("_works")).alias("count"))


def add_provenance(
    df: DataFrame,
    prov_agent: str = DEFAULT_PROV_AGENT,
    source: str = DEFAULT_SOURCE,
    prov_date: str = DEFAULT_PROV_DATE,
) -> DataFrame:
    """Add the constant agent URL, source URL and generation time."""
    return df.withColumns({"prov_agent": F.lit(prov_agent), "source": F.lit(source), "prov_date": F.lit(prov_date)})


def with_time_span(df: DataFrame) -> DataFrame:
    """Add ``time_span``: the signed calendar difference of review and work dates."""
    return _with_span(df, "citing_date", "cited_date")


def build_index(
    edges: DataFrame,
    works: DataFrame,
    prov_agent: str = DEFAULT_PROV_AGENT,
    source: str = DEFAULT_SOURCE,
    prov_date: str = DEFAULT_PROV_DATE,
) -> DataFrame:
    """Edges joined to works, with provenance and time span, in index column order."""
    joined = join_reviews_to_works(edges, works)
    return with_time_span(add_provenance(joined, prov_agent, source, prov_date)).select(*INDEX_COLUMNS)


def split_index(index: DataFrame) -> dict[str, DataFrame]:
    """The three published projections of the index, without deduplication."""
    return {
        "citation": index.select(*CITATION_COLUMNS),
        "provenance": index.select(*PROVENANCE_TABLE_COLUMNS),
        "venue": index.select(*VENUE_TABLE_COLUMNS),
    }


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop fully identical rows; nulls equal nulls."""
    return df.distinct()


def one_row_per_review(index: DataFrame) -> DataFrame:
    """One row per ``citing_doi``: the smallest of its rows in index column order."""
    return smallest_row_per_key(index, "citing_doi", INDEX_COLUMNS)


def duplicated_ocis(index: DataFrame) -> DataFrame:
    """Every row whose OCI occurs on two or more rows.

    OCI counts are aggregated map-side first, so a hot OCI never lands whole in
    one task; the rows are then kept with a semi-join.
    """
    repeated = index.groupBy("oci").count().filter(F.col("count") > 1).select("oci")
    return index.join(repeated, "oci", "left_semi").select(*INDEX_COLUMNS)


def unmatched_edges(edges: DataFrame, works: DataFrame) -> DataFrame:
    """Edges whose normalised target matches no work, with that target as ``target``."""
    keys = works.select(normalize_doi("cited_doi").alias("target"))
    return (
        edges.withColumn("target", normalize_doi("cited_doi"))
        .join(keys, "target", "left_anti")
        .select(*EDGE_COLUMNS, "target")
    )
