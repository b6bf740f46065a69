"""Column helpers built from Spark's own functions, so they stay inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, is unchanged."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def pad_code(c: Column | str, width: int = 5) -> Column:
    """Left-pad a code with '0' up to ``width`` characters.

    Longer codes are kept whole (``lpad`` alone would cut them) and nothing is
    trimmed, so a space-led code keeps its space.  NULL stays NULL.
    """
    c = col_of(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def split_list(c: Column | str) -> Column:
    """Split a list cell on '|' when the text holds one, else on ','.

    Pieces are not trimmed, so a label after ', ' keeps its leading space.
    NULL text gives a NULL list.
    """
    c = col_of(c)
    return F.when(c.isNull(), F.lit(None)).when(
        c.contains("|"), F.split(c, r"\|", -1)
    ).otherwise(F.split(c, ",", -1))


def _format(c: Column, pattern: str) -> Column:
    """format_number with a DecimalFormat pattern (half-even rounding of the exact double)."""
    return F.call_function("format_number", c, F.lit(pattern))


def integer_text(c: Column | str) -> Column:
    """Round half to even and print with comma thousands: 1234567.5 -> '1,234,568'."""
    return F.format_number(col_of(c), 0)


def percent_text(c: Column | str) -> Column:
    """A fraction as a percent with one decimal: 0.0625 -> '6.2%'."""
    return F.concat(_format(col_of(c) * F.lit(100.0), "0.0"), F.lit("%"))


def metric_text(value: Column | str, type_: Column | str) -> Column:
    """Format a feature value for display by its catalog type.

    percent and categorical values are fractions shown as percents with one
    decimal; currency is '$' and a rounded integer with comma thousands; any
    other type is the rounded integer with comma thousands.  NULL stays NULL.
    """
    value, type_ = col_of(value), col_of(type_)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(type_.isin("percent", "categorical"), percent_text(value))
        .when(type_ == "currency", F.concat(F.lit("$"), integer_text(value)))
        .otherwise(integer_text(value))
    )


def tick_text(value: Column | str, type_: Column | str) -> Column:
    """Format an axis tick: percent ticks are already percents ('12.0%')."""
    value, type_ = col_of(value), col_of(type_)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(type_ == "percent", F.concat(_format(value.cast("double"), "0.0"), F.lit("%")))
        .when(type_ == "currency", F.concat(F.lit("$"), integer_text(value.cast("double"))))
        .otherwise(integer_text(value.cast("double")))
    )


def rank_weight(priority: Column | str, n: Column | str) -> Column:
    """Weight of the feature at ``priority`` (1 = most important) among ``n``.

    With r = n - priority + 1 the raw weight is ((0.5 + 2r) + 0.5 * 2^r) / 2;
    dividing by the closed-form sum over r = 1..n makes the weights sum to 1.
    Three features give 21/41, 13/41 and 7/41.
    """
    p, n = col_of(priority).cast("double"), col_of(n).cast("double")
    r = n - p + F.lit(1.0)
    raw = ((F.lit(0.5) + F.lit(2.0) * r) + F.lit(0.5) * F.pow(F.lit(2.0), r)) / F.lit(2.0)
    total = (F.lit(0.5) * n + n * (n + F.lit(1.0)) + F.pow(F.lit(2.0), n) - F.lit(1.0)) / F.lit(2.0)
    return raw / total


def rank_weights_py(n: int) -> list[float]:
    """The same weights as :func:`rank_weight`, as Python floats, for one list."""
    raw = [((0.5 + 2 * (n - i)) + 0.5 * 2 ** (n - i)) / 2 for i in range(n)]
    total = sum(raw)
    return [w / total for w in raw]


def log10_target(c: Column | str) -> Column:
    """log10 of a target, with log10(0) = -infinity (Spark's log10 gives NULL there)."""
    c = col_of(c)
    return F.when(c == 0, F.lit(float("-inf"))).otherwise(F.log10(c))


def round_half_even_step(c: Column | str, step: float) -> Column:
    """round(c / step) * step with halves to even."""
    return F.bround(col_of(c) / F.lit(float(step)), 0) * F.lit(float(step))
