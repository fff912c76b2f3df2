"""Labelling, undersampling and train/test splitting of feature rows.

Every assignment is a deterministic function of a row's key and a seed, so it is unaffected by
row order, partitioning and task retries. `row_key` must uniquely identify a row.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, lit, pmod, struct, when

from lapsewatch.functions.shares import to_exact_fraction
from lapsewatch.functions.status import churn_label
from lapsewatch.operators.joins import lookup_join
from lapsewatch.operators.ordered import OrderedGroups, sum_before
from lapsewatch.operators.sampling import (
    exact_sample_filter,
    exact_fraction_filter,
    random_draw,
)
from lapsewatch.plans.programs import CODE
from lapsewatch.settings import ModelSettings

TRAIN, TEST, UNUSED = "train", "test", "unused"

# A program above this fraction of all rows is held out only if the others can't fill the test set.
_LARGE_PROGRAM_SHARE = 0.05


class ClassBalanceError(ValueError):
    """Raised when the class counts can't produce the requested training set."""


class ClassSizes(NamedTuple):
    """Row counts for label 0 (active) and label 1 (inactive)."""

    active: int
    inactive: int

    @classmethod
    def of(cls, rows: DataFrame) -> "ClassSizes":
        """Count the rows in each class of the `label` column."""
        label = col("label")
        return cls(*rows.agg(count_if(label == 0), count_if(label == 1)).first())

    def require_both(self) -> "ClassSizes":
        """Raise `ClassBalanceError` unless both classes are present."""
        if not all(self):
            raise ClassBalanceError(
                f"training needs both classes, but has {self.active} active and "
                f"{self.inactive} inactive rows"
            )
        return self


def labelled(features: DataFrame) -> DataFrame:
    """Add `label` (0 for active, 1 for cancelled) and drop rows with any other status."""
    return features.withColumn("label", churn_label("estado")).filter(
        isnotnull("label")
    )


def undersampling_filter(rows: DataFrame, row_key: Sequence[str], seed: int) -> Column:
    """Return a filter that keeps all inactive rows and an equal-sized random sample of active rows."""
    return _undersampling_condition(rows, ClassSizes.of(rows), row_key, seed)


def _undersampling_condition(
    rows: DataFrame, class_sizes: ClassSizes, row_key: Sequence[str], seed: int
) -> Column:
    if class_sizes.active < class_sizes.inactive:
        raise ClassBalanceError(
            f"can't undersample {class_sizes.active} active rows to {class_sizes.inactive} inactive ones"
        )
    is_active = col("label") == 0
    random_value = random_draw(row_key, seed)
    return ~is_active | exact_sample_filter(
        rows.filter(is_active), random_value, class_sizes.inactive, class_sizes.active
    )


def with_split(
    rows: DataFrame, row_key: Sequence[str], settings: ModelSettings
) -> DataFrame:
    """Add `split`, holding out exactly the test fraction (rounded up) of the balanced set."""
    class_sizes = ClassSizes.of(rows)
    in_balanced_set = _undersampling_condition(
        rows, class_sizes, row_key, settings.balance_seed
    )
    balanced_count = 2 * class_sizes.inactive
    is_held_out = exact_sample_filter(
        rows.filter(in_balanced_set),
        random_draw(row_key, settings.split_seed),
        math.ceil(balanced_count * to_exact_fraction(settings.test_share)),
        balanced_count,
    )
    return rows.withColumn(
        "split", when(~in_balanced_set, UNUSED).when(is_held_out, TEST).otherwise(TRAIN)
    )


def with_stratified_split(
    rows: DataFrame, row_key: Sequence[str], settings: ModelSettings
) -> DataFrame:
    """Add `split` without balancing, holding out exactly the test fraction (rounded up) per class."""
    is_held_out = lit(False)
    for in_class in col("label") == 0, col("label") == 1:
        class_df = rows.filter(in_class)
        is_sampled = exact_fraction_filter(
            class_df, row_key, settings.test_share, settings.split_seed
        )
        is_held_out |= in_class & is_sampled
    return rows.withColumn("split", when(is_held_out, TEST).otherwise(TRAIN))


def with_program_split(rows: DataFrame, settings: ModelSettings) -> DataFrame:
    """Add a `split` grouped by program code, treating null codes as a single group.

    Programs are held out in random order until they cover the test fraction of the rows. Sampling
    each program independently could miss that fraction widely when program sizes are skewed.
    """
    total_rows = rows.count()
    program_size = col("count")
    programs_df = (
        rows.groupBy(CODE)
        .count()
        .withColumns(
            {
                "all": lit(0),
                "is_large": program_size > _LARGE_PROGRAM_SHARE * total_rows,
                "draw": random_draw([CODE], settings.split_seed),
            }
        )
    )
    ordered_programs = OrderedGroups.of(
        programs_df, ["all"], ["is_large", "draw", CODE]
    )
    is_held_out = col("before") + program_size / 2 <= settings.test_share * total_rows
    split = when(is_held_out, TEST).otherwise(TRAIN).alias("split")
    join_key = struct(CODE).alias("_program")
    splits_df = (
        ordered_programs.with_running(before=sum_before(program_size))
        .rows()
        .select(join_key, split)
    )
    return lookup_join(
        rows.select("*", join_key), splits_df, ["_program"], "inner"
    ).drop("_program")


def row_fold(row_key: Sequence[str], num_folds: int, seed: int) -> Column:
    """Return a random zero-based fold index for each row."""
    return pmod(random_draw(row_key, seed), num_folds).cast("int")


def program_fold(row_key: Sequence[str], num_folds: int, seed: int) -> Column:
    """Return a random fold index per program, falling back to `row_key` when the code is null."""
    fold_by_code = row_fold([CODE], num_folds, seed)
    fold_by_row = row_fold(row_key, num_folds, seed)
    return when(isnotnull(CODE), fold_by_code).otherwise(fold_by_row)
