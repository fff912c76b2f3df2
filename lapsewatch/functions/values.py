"""Numeric parsing, missing-value handling and simple recoding."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    length,
    lit,
    nanvl,
    regexp_extract,
    rtrim,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, DoubleType, LongType

# Placeholder category used to count, encode and report missing strings.
MISSING_CATEGORY = "nan"

# Stricter than a cast, which would also accept "nan", "Infinity", ".5" and "1d".
_NUMBER_TEXT = r"^ *[+-]?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))? *\z"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive `value` without Spark recomputing it for each reference."""
    return transform(array(value), func)[0]


def parse_number(text: Column) -> Column:
    """Parse a double that uses a decimal point and no thousands separators; null if invalid."""
    return when(text.rlike(_NUMBER_TEXT), text.try_cast("double"))


def parse_whole_number(text: Column) -> Column:
    """Parse a bigint, also accepting "7.0" or "7e3"; exact beyond a double's 53-bit precision."""
    integer_part, fraction, exponent = (
        regexp_extract(text, _NUMBER_TEXT, group) for group in (1, 2, 3)
    )
    # A cast would round, so check that all fractional digits are zero after applying the exponent.
    significant_digits = length(rtrim(concat(integer_part, fraction), lit("0")))
    integer_digits = length(integer_part) + zeroifnull(exponent.try_cast("double"))
    return (
        when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
        .when(integer_part == "", None)
        .when(significant_digits == 0, 0)
        .when(
            significant_digits <= integer_digits,
            text.try_cast("decimal(38,0)").try_cast("bigint"),
        )
    )


def parse_as(text: Column, kind: DataType) -> Column:
    """Parse a raw string as the data type `kind`; null if it is not valid for that type."""
    if kind == LongType():
        return parse_whole_number(text)
    if kind == DoubleType():
        return parse_number(text)
    return text.try_cast(kind)


def nan_as_null(number: Column | str) -> Column:
    """Replace NaN with null, as Spark sorts NaN above every number and propagates it into means."""
    return nanvl(number, lit(None))


def fill_missing_category(text: Column | str) -> Column:
    """Replace nulls with `MISSING_CATEGORY` so that they form their own category."""
    return coalesce(text, lit(MISSING_CATEGORY))


def nullify_matching(text: Column, pattern: str) -> Column:
    """Replace `text` with null where it is empty or contains a match for the regex `pattern`."""
    return when((text != "") & ~text.rlike(pattern), text)


def recode(text: Column, replacements: Mapping[str, str]) -> Column:
    """Map exact matches through `replacements`, leaving unmapped values unchanged."""

    def apply_replacements(value: Column) -> Column:
        return coalesce(
            *[when(value == old, new) for old, new in replacements.items()], value
        )

    return evaluate_once(text, apply_replacements)


def in_open_range(number: Column, low: float, high: float) -> Column:
    """Check whether `number` is strictly between the bounds; false if it is null."""
    return number.isNotNull() & (number > low) & (number < high)
