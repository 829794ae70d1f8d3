"""Number-to-text formats used by reports and header tables."""

from pyspark.sql import Column, functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def two_decimals(x) -> Column:
    """The value rounded to two decimals from its exact binary value, ties to
    even, without grouping separators (``0.125`` gives ``0.12``); NULL stays
    NULL, and the non-finite values read ``nan``, ``inf`` and ``-inf``."""
    v = _col(x).cast("double")
    inf = F.lit(float("inf"))
    return (F.when(F.isnan(v), F.lit("nan"))
            .when(v == inf, F.lit("inf"))
            .when(v == -inf, F.lit("-inf"))
            .otherwise(F.call_function("format_number", v, F.lit("0.00"))))


def shortest_double_text(x) -> Column:
    """The shortest decimal text that reads back as the same double, in plain
    notation with at least one digit after the point (``8050.5``, ``12264.0``,
    ``-999.25``). NULL stays NULL.

    Spark's double-to-text cast already gives the shortest digits, but switches
    to scientific notation for large and small magnitudes; those are rewritten
    as plain decimals with the same digits."""
    s = _col(x).cast("double").cast("string")
    sign = F.regexp_extract(s, r"^(-?)", 1)
    lead = F.regexp_extract(s, r"^-?(\d)", 1)
    frac = F.regexp_replace(F.regexp_extract(s, r"^-?\d\.(\d*)E", 1), "0+$", "")
    digits = F.concat(lead, frac)
    n = F.length(digits)
    e = F.regexp_extract(s, r"E(-?\d+)$", 1).cast("int")
    big = F.when(
        n <= e + 1, F.concat(digits, F.repeat(F.lit("0"), e + 1 - n), F.lit(".0"))
    ).otherwise(
        F.concat(F.substr(digits, F.lit(1), e + 1), F.lit("."), F.substr(digits, e + 2, n))
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits)
    plain = F.concat(sign, F.when(e >= 0, big).otherwise(small))
    finite = ~(F.isnan(_col(x)) | (F.abs(_col(x)) == F.lit(float("inf"))))
    return F.when(s.contains("E") & finite, plain).otherwise(s)
