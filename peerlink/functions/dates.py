"""Dates of records: creation dates, their precision and calendar time spans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlink.config import INVALID_DATES
from peerlink.functions._util import as_col


def created_date(c) -> Column:
    """The first 10 characters of a ``created.date_time`` text, with no time-zone change."""
    return F.substring(as_col(c), 1, 10)


def date_precision(c) -> Column:
    """``'date'`` for 10 or more characters, ``'gYearMonth'`` for 7, ``'gYear'`` for 4, else null.

    Only the length counts, not whether the text is a valid date.
    """
    n = F.length(as_col(c))
    return F.when(n >= 10, "date").when(n >= 7, "gYearMonth").when(n >= 4, "gYear")


def parse_partial_date(c) -> Column:
    """Parse the first 10 characters as a date, a missing month or day being 1; null if invalid."""
    s = F.substring(as_col(c), 1, 10)
    n = F.length(s)
    full = F.when(n == 4, F.concat(s, F.lit("-01-01"))).when(n == 7, F.concat(s, F.lit("-01"))).otherwise(s)
    return F.try_to_date(full, "yyyy-MM-dd")


def time_span_parts(citing, cited) -> list[tuple[str, Column]]:
    """The steps of :func:`time_span` as ``(name, expression)`` pairs, each using earlier names.

    Adding them one ``withColumn`` at a time lets every step be computed once
    per row; nesting them into one expression would repeat the inner steps many
    times over and overflow the generated code.
    """
    sa, sb = as_col(citing), as_col(cited)
    a, b = F.col("_ts_a"), F.col("_ts_b")
    m0 = (F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)
    m = F.col("_ts_m")
    days = F.abs(F.datediff(a, F.add_months(b, m)))
    months = F.abs(m)
    years = F.floor(months / 12).cast("int")
    rest = (months % 12).cast("int")
    parts = F.concat_ws(
        "",
        F.when(years > 0, F.concat(years.cast("string"), F.lit("Y"))),
        F.when(rest > 0, F.concat(rest.cast("string"), F.lit("M"))),
        F.when(F.col("_ts_days") > 0, F.concat(F.col("_ts_days").cast("string"), F.lit("D"))),
    )
    body = F.concat(F.lit("P"), F.when(parts == "", F.lit("0D")).otherwise(parts))
    signed = F.when(a < b, F.concat(F.lit("-"), body)).otherwise(body)
    invalid = a.isNull() | b.isNull() | (F.length(sa) < 4) | (F.length(sb) < 4)
    return [
        ("_ts_a", parse_partial_date(sa)),
        ("_ts_b", parse_partial_date(sb)),
        ("_ts_m0", m0),
        ("_ts_shift", F.add_months(b, F.col("_ts_m0"))),
        (
            "_ts_m",
            F.when((a >= b) & (F.col("_ts_shift") > a), F.col("_ts_m0") - 1)
            .when((a < b) & (F.col("_ts_shift") < a), F.col("_ts_m0") + 1)
            .otherwise(F.col("_ts_m0")),
        ),
        ("_ts_days", days),
        ("_ts_span", F.when(invalid, F.lit(INVALID_DATES)).otherwise(signed)),
    ]


def with_time_span(df: DataFrame, citing: str, cited: str, name: str = "time_span") -> DataFrame:
    """Add column ``name``: the signed calendar difference ``citing - cited`` as ISO 8601 duration text.

    Whole months are counted toward zero so that adding them to the earlier date
    (with the day clamped to the month end) does not pass the later one; the rest
    is days.  ``P`` plus the non-zero parts ``nY``, ``nM``, ``nD`` or ``P0D``, with a
    leading ``-`` when the review predates the work.  ``'Invalid dates'`` when
    either date is missing, shorter than four characters or not a valid date.
    """
    steps = time_span_parts(citing, cited)
    columns = [c for c in df.columns if c != name]
    for step, expr in steps:
        df = df.withColumn(step, expr)
    # The value leaves through a one-element explode.  A later filter on the span
    # (such as "starts with '-'") then stays above it instead of being pushed
    # down with every step substituted into one oversized condition.
    return df.select(*columns, F.explode(F.array(F.col("_ts_span"))).alias(name))
