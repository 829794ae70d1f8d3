"""Validity, petrophysical formulas and sentinel masking as column expressions."""

from pyspark.sql import Column, functions as F

from borelog.schema import MATRIX_DENSITY, SENTINEL


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def valid_reading(c, sentinel: float = SENTINEL) -> Column:
    """True when a reading is usable by the formulas: not NULL, not zero and not
    the sentinel. NaN and negative readings count as valid. Never NULL."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(0.0)) & (c != F.lit(sentinel))


def porosity(x="r15p", matrix: float = MATRIX_DENSITY, sentinel: float = SENTINEL) -> Column:
    """phi = 1 - x / matrix when x is valid, else NULL; not clamped."""
    x = _col(x)
    return F.when(valid_reading(x, sentinel), F.lit(1.0) - x / F.lit(float(matrix)))


def _saturation_denominator(shallow, deep) -> Column:
    return F.lit(1.0) + F.try_divide(_col(shallow), _col(deep))


def water_saturation(shallow="r09p", deep="r39p", sentinel: float = SENTINEL) -> Column:
    """sw = 1 / (1 + shallow / deep) when both are valid, else NULL.

    A zero denominator gives NULL (those rows are the singular ones). NaN flows
    through, and an infinite ratio of infinities gives NaN; not clamped."""
    both = valid_reading(shallow, sentinel) & valid_reading(deep, sentinel)
    return F.when(both, F.try_divide(F.lit(1.0), _saturation_denominator(shallow, deep)))


def is_singular(shallow="r09p", deep="r39p", sentinel: float = SENTINEL) -> Column:
    """True when both resistivities are valid and 1 + shallow/deep is exactly 0.

    The denominator itself is tested: NaN or infinite ratios are not singular."""
    both = valid_reading(shallow, sentinel) & valid_reading(deep, sentinel)
    return both & (_saturation_denominator(shallow, deep) == F.lit(0.0))


def masked(c, sentinel: float = SENTINEL) -> Column:
    """The reading with the sentinel and NaN turned into NULL; zero stays."""
    c = _col(c)
    return F.when(~((c == F.lit(sentinel)) | F.isnan(c)), c)


def finite_reading(c, sentinel: float = SENTINEL) -> Column:
    """The reading with the sentinel, NaN and the infinities turned into NULL; zero stays."""
    c = _col(c)
    return F.when((F.abs(c) < F.lit(float("inf"))) & (c != F.lit(sentinel)), c)


def masked_columns(names, sentinel: float = SENTINEL) -> dict:
    """``{name: masked(name)}`` for ``DataFrame.withColumns``."""
    return {n: masked(n, sentinel) for n in names}


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))
