"""Who reviews whose work, by ORCID."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlink.functions.authors import strip_space
from peerlink.functions.dois import non_empty, normalize_doi
from peerlink.operators.extract import select_non_reviews, select_reviews


def _people(authors: str):
    """The distinct ORCIDs of an author list, without outer white space and in lower case."""
    return F.array_distinct(F.filter(F.transform(authors, lambda a: F.lower(strip_space(a["orcid"]))), non_empty))


def reviewer_author_links(records: DataFrame) -> DataFrame:
    """One row per reviewer and author of a reviewed work: ``reviewer_orcid, author_orcid, reviews, works, mutual``.

    ``reviews`` and ``works`` are distinct DOIs; ``mutual`` tells whether the author
    also reviewed a work of the reviewer, which holds for every self-review.

    The join meets on the work, and Spark splits a work that draws a large share of
    all reviews.  From there on rows are dealt by pair of people, never by
    person, so one who takes part in a large share of all links is spread over
    the tasks.  Repeated records change nothing.
    """
    reviews = select_reviews(records).filter(non_empty("doi")).select(
        F.col("doi").alias("review"), _people("author").alias("reviewers"), F.explode("relation.is_review_of.id").alias("target")
    )
    reviews = reviews.select(normalize_doi("target").alias("work"), "review", F.explode("reviewers").alias("reviewer_orcid")).distinct()
    works = select_non_reviews(records).filter(non_empty("doi") & non_empty("url"))
    works = works.select(normalize_doi("doi").alias("work"), F.explode(_people("author")).alias("author_orcid")).distinct()
    links = reviews.join(works, "work").groupBy("reviewer_orcid", "author_orcid").agg(
        F.count_distinct("review").alias("reviews"), F.count_distinct("work").alias("works")
    )
    # A pair and its opposite meet under the same two people in order.
    both = Window.partitionBy(F.least("reviewer_orcid", "author_orcid"), F.greatest("reviewer_orcid", "author_orcid"))
    mutual = (F.count(F.lit(1)).over(both) > 1) | (F.col("reviewer_orcid") == F.col("author_orcid"))
    return links.select("reviewer_orcid", "author_orcid", "reviews", "works", mutual.alias("mutual"))
