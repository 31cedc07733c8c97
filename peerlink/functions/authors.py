"""Author strings of reviews and the counts derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerlink.functions._util import as_col

# White space as Python's str.strip removes it: Unicode White_Space plus the
# information separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_space(c) -> Column:
    """Remove white space (Unicode, not only ASCII spaces) from both ends."""
    return F.regexp_replace(as_col(c), _EDGE_SPACE, "")


def format_authors(c) -> Column:
    """Render an author array as one string.

    Each author becomes ``family, given`` when both stripped names are non-empty and
    ``family`` otherwise (``''`` when it is missing), followed by ``(ORCID: <orcid>)``
    when the ORCID is non-empty.  Entries are joined with ``"; "`` in input order,
    empty ones kept.  A null or empty list gives ``''``.
    """

    def one(a: Column) -> Column:
        family = F.coalesce(strip_space(a["family"]), F.lit(""))
        given = F.coalesce(strip_space(a["given"]), F.lit(""))
        name = F.when((family != "") & (given != ""), F.concat(family, F.lit(", "), given)).otherwise(family)
        orcid = a["orcid"]
        return F.when(
            orcid.isNotNull() & (orcid != ""), F.concat(name, F.lit(" (ORCID: "), orcid, F.lit(")"))
        ).otherwise(name)

    return F.coalesce(F.array_join(F.transform(as_col(c), one), "; "), F.lit(""))


def author_missing(c) -> Column:
    """An author string counts as missing when it is null, ``''`` or ``'n/a'``."""
    c = as_col(c)
    return c.isNull() | c.isin("", "n/a")


def author_count(c) -> Column:
    """Number of authors: semicolons plus one, 0 when the string is missing."""
    c = as_col(c)
    return F.when(author_missing(c), F.lit(0)).otherwise(F.regexp_count(c, F.lit(";")) + 1).cast("bigint")


def orcid_count(c) -> Column:
    """Occurrences of the upper-case text ``ORCID``, 0 when the string is missing."""
    c = as_col(c)
    return F.when(author_missing(c), F.lit(0)).otherwise(F.regexp_count(c, F.lit("ORCID"))).cast("bigint")
