"""Venue columns: ISSN pairs and printable labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerlink.functions._util import as_col


def issn_part(c, i: int) -> Column:
    """Part ``i`` (0 or 1) of an ISSN list joined with ``', '``.

    Part 0 is ``''`` when the list is null or empty; part 1 has its surrounding
    spaces trimmed and is null when there is no comma.  Further parts are ignored.
    """
    c = as_col(c)
    part = F.get(F.split(c, ","), F.lit(i))
    if i == 0:
        return F.coalesce(part, F.lit(""))
    return F.trim(part)


def venue_label(c) -> Column:
    """The venue title, or the text ``'None'`` for a missing title."""
    c = as_col(c)
    return F.when(c.isNull() | (c == ""), F.lit("None")).otherwise(c)


def split_issn(c) -> Column:
    """``struct(issn1, issn2)`` of an ISSN list joined with ``', '``; see :func:`issn_part`."""
    return F.struct(issn_part(c, 0).alias("issn1"), issn_part(c, 1).alias("issn2"))
