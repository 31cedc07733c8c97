"""DOI handling: emptiness, normalisation for joins, the encoded tail, catalogue extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerlink.functions._util import as_col


def non_empty(c) -> Column:
    """True when the string is neither null nor ``''``."""
    c = as_col(c)
    return c.isNotNull() & (c != F.lit(""))


def normalize_doi(c) -> Column:
    """Join form of a DOI: newlines and dots stripped from both ends, then lower-cased.

    Inner spaces and a trailing space stay, so a target spoilt by a trailing space
    matches no work.
    """
    return F.lower(F.btrim(as_col(c), F.lit("\n.")))


def doi_tail(c) -> Column:
    """The characters after the first three (``10.``), which an OCI encodes."""
    return F.substr(as_col(c), F.lit(4))


def extract_doi(c) -> Column:
    """The text after the first ``doi:`` of an identifier list, up to the next space.

    ``''`` when there is no ``doi:``.  Case, commas and every other character are kept.
    """
    return F.regexp_extract(as_col(c), r"doi:([^ ]*)", 1)
