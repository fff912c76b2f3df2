"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    get,
    inline,
    lit,
    log2,
    sequence,
    size,
    when,
    zeroifnull,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once no matter how often it is referenced.

    Spark otherwise re-evaluates a subexpression at each reference in a lambda, even per element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names.

    The struct is evaluated once per row, even if a downstream filter references one of its fields.
    """
    fields = inline(F.array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    other_cols = [
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*[f"`{name}`" for name in other_cols], fields)


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., `count` - 1."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def array_sum(values: Column, transform: Callable[[Column], Column]) -> Column:
    """Apply `transform` to each array element and return the sum as a bigint."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + transform(x))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the cumulative sum or maximum of an array of non-negative bigints.

    Uses a prefix scan in which each pass doubles the range an element covers. Appending to an array
    one element at a time would take quadratic time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride)))
        )

    def get_scan_levels(array: Column) -> Column:
        return indices(ceil(log2(size(array))).cast("int"))

    return let(
        values, lambda array: aggregate(get_scan_levels(array), array, scan_step)
    )
