"""The index as RDF triples, one row per triple: ``subject, predicate, object, datatype``.

``datatype`` is null when the object is an IRI.  Each index row expands into an
array of optional triples that is compacted and inlined, all in the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlink.config import CITO, DEFAULT_BASE_URL, INVALID_DATES, PROV, RDF_TYPE, XSD
from peerlink.functions.dates import date_precision
from peerlink.functions.dois import non_empty
from peerlink.functions.rdf import escape_iri

TRIPLE_COLUMNS = ["subject", "predicate", "object", "datatype"]


def citation_subject(base_url: str = DEFAULT_BASE_URL) -> Column:
    """``base_url + 'ci/'`` followed by the OCI without its ``oci:`` prefix."""
    return escape_iri(F.concat(F.lit(base_url + "ci/"), F.substr(F.col("oci"), F.lit(5))))


def _triple(subject: Column, predicate: str, obj: Column, datatype: Column | None = None) -> Column:
    return F.struct(
        subject.alias("subject"),
        F.lit(predicate).alias("predicate"),
        obj.alias("object"),
        (datatype if datatype is not None else F.lit(None).cast("string")).alias("datatype"),
    )


def _data_triples(subject: Column) -> list[Column]:
    precision = date_precision("citing_date")
    span = F.col("time_span")
    has_span = precision.isNotNull() & non_empty(span) & (span != F.lit(INVALID_DATES))
    return [
        _triple(subject, RDF_TYPE, F.lit(CITO + "Citation")),
        _triple(subject, CITO + "hasCitationCharacterisation", F.lit(CITO + "reviews")),
        F.when(non_empty("citing_url"), _triple(subject, CITO + "hasCitingEntity", escape_iri("citing_url"))),
        F.when(non_empty("cited_url"), _triple(subject, CITO + "hasCitedEntity", escape_iri("cited_url"))),
        F.when(
            precision.isNotNull(),
            _triple(subject, CITO + "hasCitationCreationDate", F.col("citing_date"), F.concat(F.lit(XSD), precision)),
        ),
        F.when(has_span, _triple(subject, CITO + "hasCitationTimeSpan", span, F.lit(XSD + "duration"))),
    ]


def _provenance_triples(subject: Column) -> list[Column]:
    return [
        F.when(non_empty("prov_agent"), _triple(subject, PROV + "wasAttributedTo", escape_iri("prov_agent"))),
        F.when(non_empty("source"), _triple(subject, PROV + "hadPrimarySource", escape_iri("source"))),
        F.when(
            non_empty("prov_date"),
            _triple(subject, PROV + "generatedAtTime", F.col("prov_date"), F.lit(XSD + "dateTime")),
        ),
    ]


def index_triples(
    index: DataFrame, base_url: str = DEFAULT_BASE_URL, include_data: bool = True, include_prov: bool = False
) -> DataFrame:
    """Distinct triples of the index rows: citation data and/or provenance."""
    subject = citation_subject(base_url)
    entries = (_data_triples(subject) if include_data else []) + (_provenance_triples(subject) if include_prov else [])
    if not entries:
        return index.sparkSession.createDataFrame([], ", ".join(f"{c} STRING" for c in TRIPLE_COLUMNS))
    exploded = index.select(F.inline(F.array_compact(F.array(*entries))))
    return exploded.select(*TRIPLE_COLUMNS).distinct()


def citation_triples(index: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    return index_triples(index, base_url, include_data=True, include_prov=False)


def provenance_triples(index: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    return index_triples(index, base_url, include_data=False, include_prov=True)


def predicate_counts(triples: DataFrame) -> DataFrame:
    """Triples per predicate, a total row (predicate null) and triples per distinct subject.

    The total comes from a global aggregate, so it exists even for no triples;
    the per-predicate rows are few (one per predicate), and one window over
    them and the total spreads the subject count.
    """
    per = triples.groupBy("predicate").agg(F.count(F.lit(1)).alias("triples")).withColumn(
        "_subjects", F.lit(None).cast("bigint")
    )
    total = triples.agg(
        F.count(F.lit(1)).alias("triples"), F.count_distinct("subject").alias("_subjects")
    ).select(F.lit(None).cast("string").alias("predicate"), "triples", "_subjects")
    rows = per.unionByName(total)
    subjects = F.max("_subjects").over(Window.partitionBy())
    return rows.select(
        "predicate",
        "triples",
        F.try_divide(F.col("triples").cast("double"), subjects.cast("double")).alias("per_citation"),
    )
