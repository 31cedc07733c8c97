"""Extraction: review edges and work rows from registration records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlink.config import OCI_SUPPLIER_PREFIX
from peerlink.functions.authors import format_authors
from peerlink.functions.dates import created_date
from peerlink.functions.dois import non_empty
from peerlink.functions.oci import oci
from peerlink.operators.codebook import codebook_map

REVIEW_TYPE = "peer-review"
# The record fields the extraction reads; every other field is pruned at the scan.
RECORD_FIELDS = ["doi", "url", "type", "created", "relation", "author", "issn", "container_title"]
EDGE_COLUMNS = ["oci", "citing_doi", "cited_doi", "citing_date", "citing_url", "author_info"]
WORK_COLUMNS = ["cited_doi", "cited_url", "cited_issn", "cited_venue", "cited_date"]


def select_reviews(records: DataFrame) -> DataFrame:
    """Records whose type is exactly ``peer-review``."""
    return records.filter(F.col("type") == F.lit(REVIEW_TYPE))


def select_non_reviews(records: DataFrame) -> DataFrame:
    """All other records, those without a type included."""
    return records.filter(~F.col("type").eqNullSafe(F.lit(REVIEW_TYPE)))


def review_edge_rows(records: DataFrame) -> DataFrame:
    """One row per review and non-empty reviewed DOI, before OCIs and deduplication.

    Columns ``citing_doi, cited_doi, citing_date, citing_url, author_info``; DOIs as
    given.  The author string is rendered once per review, before the explode.
    """
    reviews = select_reviews(records).filter(non_empty("doi"))
    exploded = reviews.select(
        F.col("doi").alias("citing_doi"),
        created_date(F.col("created.date_time")).alias("citing_date"),
        F.col("url").alias("citing_url"),
        format_authors("author").alias("author_info"),
        F.explode("relation.is_review_of").alias("_target"),
    )
    return exploded.select(
        "citing_doi",
        F.col("_target.id").alias("cited_doi"),
        "citing_date",
        "citing_url",
        "author_info",
    ).filter(non_empty("cited_doi"))


def with_oci(edge_rows: DataFrame, code_map: Column, prefix: str = OCI_SUPPLIER_PREFIX) -> DataFrame:
    """Prepend the OCI of each edge, with the codes of :func:`~peerlink.operators.codebook.codebook_map`."""
    return edge_rows.select(oci("citing_doi", "cited_doi", code_map, prefix).alias("oci"), *edge_rows.columns)


def smallest_row_per_key(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keep one row per ``key``: the smallest in ``columns`` order, nulls first.

    ``min`` over a struct is a combinable aggregate, so a hot key is reduced
    map-side before the shuffle.
    """
    rest = [c for c in columns if c != key]
    return df.groupBy(key).agg(F.min(F.struct(*rest)).alias("_row")).select(
        *[F.col(key) if c == key else F.col(f"_row.{c}") for c in columns]
    )


def dedupe_by_oci(edges: DataFrame) -> DataFrame:
    """One edge per OCI, the smallest row in column order."""
    return smallest_row_per_key(edges, "oci", EDGE_COLUMNS)


def review_edges(records: DataFrame, codebook: DataFrame, prefix: str = OCI_SUPPLIER_PREFIX) -> DataFrame:
    """Deduplicated review edges of ``records`` with OCIs from an extended ``codebook``."""
    return dedupe_by_oci(with_oci(review_edge_rows(records), codebook_map(codebook), prefix))


def work_rows(records: DataFrame) -> DataFrame:
    """Flatten every non-review record with a DOI and a URL into a work row; repeats stay."""
    works = select_non_reviews(records).filter(non_empty("doi") & non_empty("url"))
    return works.select(
        F.col("doi").alias("cited_doi"),
        F.col("url").alias("cited_url"),
        F.coalesce(F.array_join("issn", ", "), F.lit("")).alias("cited_issn"),
        F.coalesce(F.array_join("container_title", ", "), F.lit("")).alias("cited_venue"),
        created_date(F.col("created.date_time")).alias("cited_date"),
    )
