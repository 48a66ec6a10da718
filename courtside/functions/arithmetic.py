"""Missing value handling, rounding and exact ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(figure: Column) -> Column:
    """Replace NaN, which the feeds use for missing values, with null."""
    return F.nanvl(figure, F.lit(None).cast("double"))


def truncated(figure: Column) -> Column:
    """Truncate a feed value toward zero to a bigint, returning null if it is missing."""
    return nan_to_null(figure).try_cast("bigint")


def count_or_zero(figure: Column) -> Column:
    """Truncate a feed value toward zero to a bigint, returning 0 if it is missing."""
    return F.zeroifnull(truncated(figure))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a double as NumPy does: scale it, round to the nearest integer (ties to even) and scale back."""
    scale = 10.0**decimals
    # Adding zero normalizes -0.0 to 0.0.
    return F.rint(value * scale) / scale + 0.0


def exact_mean(figure: Column, weight: Column, decimals: int) -> Column:
    """Aggregate doubles, quantized to six decimal places, into a weighted mean rounded half to even.

    The high and low bits of the fixed-point values are summed separately, which avoids 64-bit overflow and is much faster
    than summing decimals. Terms of magnitude 1e9 or more have no reliable sixth decimal place and are summed as doubles.
    """
    is_large = F.abs(figure * weight) >= 1e9
    fixed_point = (
        F.when(is_large, 0).otherwise(F.rint(figure * 1e6)).cast("bigint") * weight
    )
    high_sum = F.sum(F.shiftright(fixed_point, 16))
    low_sum = F.sum(fixed_point.bitwiseAND(2**16 - 1))
    exact_part = exact_ratio(
        (high_sum.cast("decimal(19, 0)") * 2**16 + low_sum) / 1_000_000, F.sum(weight)
    )
    large_part = F.sum(F.when(is_large, figure * weight)) / F.sum(weight)
    return F.coalesce(
        F.bround(large_part + exact_part.cast("double"), decimals),
        F.bround(exact_part, decimals).cast("double"),
    )


def exact_ratio(total: Column, count: Column) -> Column:
    """Return `total / count` as a decimal with scale 20, or null if `count` is 0.

    Doubles cannot represent most rounding midpoints (2.675 is stored as slightly less), so use this for means
    that must be rounded from their exact value. `total` may have up to six decimal places.
    """
    return F.try_divide(total.cast("decimal(24, 6)"), count.cast("decimal(20, 0)"))


def microseconds(moment: Column) -> Column:
    """Convert a `timestamp_ntz` to microseconds since the Unix epoch, regardless of the session time zone."""
    elapsed = moment - F.lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(18, 6)") * 1_000_000).cast("bigint")
