"""Exact means, rounding and the category labels of the analytics views.

Means are computed in decimal arithmetic: each value is taken to 6 decimal places, summed
exactly (independent of row order and partitioning) and divided by the count. The quotient keeps
14 places, so that equal means tie and different ones do not. Rounding to 2 places is half away
from zero on that value, so results do not depend on how a double happens to sit next to a
``.xx5`` boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type of one input value, and of sums: 6 places, magnitudes below 10^32.
VALUE_DECIMAL = "decimal(38,6)"
MEAN_DECIMAL = "decimal(38,14)"

# Wind categories by unrounded mean speed in m/s, checked in this order; anything else is the last.
WIND_CATEGORIES = [(3, "Calm"), (8, "Light Breeze"), (14, "Moderate Wind")]
WIND_OTHERWISE = "Strong Wind"

# Humidity categories by unrounded mean percent, checked in this order; anything else is the last.
HUMIDITY_CATEGORIES = [(80, "High Humidity"), (50, "Moderate Humidity")]
HUMIDITY_OTHERWISE = "Low Humidity"


def as_decimal(x: Column) -> Column:
    """A double taken to 6 decimal places; NULL for NULL, NaN or infinite input."""
    return x.try_cast(VALUE_DECIMAL)


def decimal_sum(x: Column) -> Column:
    """Aggregate: exact sum of the non-NULL values."""
    return F.sum(as_decimal(x))


def decimal_count(x: Column) -> Column:
    """Aggregate: number of values that enter ``decimal_sum``."""
    return F.count(as_decimal(x))


def mean_of(total: Column, n: Column) -> Column:
    """Mean from a decimal sum and a count, to 14 places; NULL when the count is 0."""
    n = F.nullif(n, F.lit(0))
    # Spark keeps more places of a quotient the fewer digits its operands may have.
    close = total.try_cast("decimal(28,6)") / n.cast("decimal(12,0)")
    return F.coalesce(close.cast(MEAN_DECIMAL), (total / n).try_cast(MEAN_DECIMAL))


def plain_mean(total: Column, n: Column) -> Column:
    """Mean from a decimal sum and a count as a double, not rounded; NULL when the count is 0."""
    return total.cast("double") / F.nullif(n, F.lit(0))


def exact_mean(x: Column) -> Column:
    """Aggregate: exact mean of the non-NULL values, as a decimal."""
    return mean_of(decimal_sum(x), decimal_count(x))


def round2(dec: Column) -> Column:
    """A decimal rounded to 2 places, half away from zero, as a double."""
    return F.round(dec, 2).cast("double")


def round2_double(x: Column) -> Column:
    """A double rounded to 2 places through its 6-place decimal value; one beyond decimals stays as it is."""
    return F.coalesce(round2(as_decimal(x)), x.cast("double"))


def percentage(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded to 2 places, half away from zero."""
    ratio = (part.cast("decimal(20,0)") * F.lit(100)) / F.nullif(whole, F.lit(0)).cast("decimal(20,0)")
    return round2(ratio)


def _categorise(mean: Column, thresholds, otherwise: str, below: bool) -> Column:
    expr = None
    for bound, label in thresholds:
        cond = mean < F.lit(bound) if below else mean >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def wind_category(mean: Column) -> Column:
    """Category of an unrounded mean wind speed; a NULL mean falls to the last label."""
    return _categorise(mean, WIND_CATEGORIES, WIND_OTHERWISE, below=True)


def humidity_category(mean: Column) -> Column:
    """Category of an unrounded mean humidity; a NULL mean falls to the last label."""
    return _categorise(mean, HUMIDITY_CATEGORIES, HUMIDITY_OTHERWISE, below=False)
