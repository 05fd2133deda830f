"""Strict number parsing and exactly rounded ratios."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Spark's own cast would also accept 'NaN', 'Infinity', '12d' and hexadecimal numbers.
_DECIMAL_NUMBER = r"\A\s*[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*\z"


def parse_number(value: Column, data_type: str = "float") -> Column:
    """Parse a decimal number in ASCII digits. Anything else, such as '$30', returns null."""
    text = value.cast("string")
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast(data_type))


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return a whole-number percentage, rounded half away from zero; null if `denominator` is 0.

    Scaling before dividing avoids floating-point error on exact halves, so 23/40 gives 58.
    """
    return F.round(F.try_divide(numerator * 100.0, denominator))


def share_of_total(amount: Column | str, *partition_cols: str) -> Column:
    """Return each row's share of its group total. Intended for pre-aggregated rows."""
    return F.try_divide(amount, F.sum(amount).over(Window.partitionBy(*partition_cols)))


def bitmap_index_and_mask(number: Column) -> tuple[Column, Column]:
    """Return the word index and bit mask of an integer in a bitmap of 64-bit words."""
    bit_offset = number.bitwiseAND(63).cast("int")
    return F.shiftright(number, 6), F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_offset
    )
