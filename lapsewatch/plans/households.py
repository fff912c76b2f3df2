"""Per-holder features from the member roster: kinships, professions, ages and plans.

The holder's name is the only join key between the roster and programs, and it is skewed: one
company can account for much of the roster. Every step therefore aggregates by holder before joining.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from lapsewatch.functions.shares import share_of
from lapsewatch.functions.text import clean_text, compact_label
from lapsewatch.functions.values import fill_missing_category, nan_as_null, recode
from lapsewatch.operators.categories import (
    CATCH_ALL,
    safe_column_name,
    count_map,
    with_support_threshold,
)
from lapsewatch.operators.joins import LookupTable, lookup_join
from lapsewatch.operators.memo import map_labels
from lapsewatch.operators.reshape import conditional_sums
from lapsewatch.plans import programs
from lapsewatch.schemas import KINSHIP_COUNT_COLUMNS, PROFESSION_COUNT_COLUMNS
from lapsewatch.settings import FeatureSettings
from lapsewatch.storage.scratch import materialize

HOLDER = "tomador"
MEAN_AGE = "promedio_edad_inscritos"
# Map column with the counts of frequent categories that are not model inputs.
EXTRA_MEMBER_COUNTS = "otros_inscritos"
PLAN_KEY = ("plan_raw", "profesion_raw")
# At most one of each is expected per holder; more indicates several people sharing a name.
SINGULAR_KINSHIPS = ("madre", "esposa", "esposo")


class CategoryFamily(NamedTuple):
    """A categorical roster column whose frequent values are pivoted into count columns.

    Attributes:
        name: The family's name in the output.
        source: The source column in the roster.
        synonyms: Mapping from cleaned values to their canonical category.
        omitted: Categories that never get a column, regardless of frequency.
        model_columns: Mapping from category to column name, for columns that are always present.
        share: The `FeatureSettings` field with the family's support threshold, as a fraction.
    """

    name: str
    source: str
    synonyms: Mapping[str, str]
    omitted: Sequence[str]
    model_columns: Mapping[str, str]
    share: str

    def category(self, stop_words: frozenset[str], label: Column) -> Column:
        """Normalize a raw label to its canonical category."""
        return recode(
            fill_missing_category(clean_text(label, stop_words)), self.synonyms
        )

    def column(self, category: Column) -> Column:
        """Return the name of a category's count column."""
        model_column = when(
            category.isin(*self.model_columns), recode(category, self.model_columns)
        )
        return model_column.otherwise(safe_column_name(lit(f"q_{self.name}"), category))


PROFESSION = CategoryFamily(
    name="profesion",
    source="profesion_inscrito",
    # Placeholders for no profession, and a common synonym for homemaker.
    synonyms={
        "": CATCH_ALL,
        "nan": CATCH_ALL,
        "ninguna": CATCH_ALL,
        "identificada": CATCH_ALL,
        "ama casa": "hogar",
    },
    omitted=[CATCH_ALL],
    model_columns={name.replace("_", " "): name for name in PROFESSION_COUNT_COLUMNS},
    share="profession_share",
)
KINSHIP = CategoryFamily(
    name="parentesco",
    source="parentesco",
    synonyms={"": CATCH_ALL},
    omitted=[CATCH_ALL, "titular"],
    model_columns={name: name for name in KINSHIP_COUNT_COLUMNS},
    share="kinship_share",
)
CATEGORY_FAMILIES = (PROFESSION, KINSHIP)


def is_plausible_household() -> Column:
    """Check that a household has at most one mother, one wife and one husband."""
    return zeroifnull(greatest(*SINGULAR_KINSHIPS)) < 2


class MemberCounts:
    """Member counts by holder and cleaned category, materialized once for reuse.

    Only members with a sales branch are counted. A category's support is its number of distinct
    holders, so a single company's staff can't make it frequent.
    """

    def __init__(
        self,
        roster: DataFrame,
        stop_words: frozenset[str],
        settings: FeatureSettings = FeatureSettings(),
        families: Sequence[CategoryFamily] = CATEGORY_FAMILIES,
    ) -> None:
        self._settings = settings
        self._families = families
        self._model_columns = [
            name for family in families for name in family.model_columns.values()
        ]
        members = roster.select(
            col("nombre_tomador").alias(HOLDER),
            "sucursal_venta",
            nan_as_null("edad_inscrito").alias("edad"),
            *[col(family.source).alias(family.name) for family in families],
        )
        for family in families:
            members = map_labels(
                members, family.name, partial(family.category, stop_words)
            )
        self._counts = materialize(
            members.unpivot(
                [HOLDER, "sucursal_venta", "edad"], None, "familia", "categoria"
            )
            .groupBy("familia", "categoria", HOLDER)
            .agg(
                F.count("*").alias("filas"),
                F.count("sucursal_venta").alias("inscritos"),
                F.count("edad").alias("con_edad"),
                F.sum("edad").alias("suma_edad"),
            )
        )

    def support(self) -> DataFrame:
        """Return the row count, holder count and frequent flag per family and category."""
        first_family = self._counts.filter(col("familia") == self._families[0].name)
        total_members = first_family.agg(F.sum("inscritos")).scalar()
        support = self._counts.groupBy("familia", "categoria").agg(
            F.sum("filas").alias("filas"), F.count(HOLDER).alias("soporte")
        )
        threshold = self._by_family(
            lambda f: share_of(total_members, getattr(self._settings, f.share))
        )
        return with_support_threshold(support, threshold)

    def frequent(self) -> DataFrame:
        """Return `inscritos` per holder, family and category, for feature categories only."""
        feature_counts = self._features.join_to(self._by_holder(), "semi")
        return feature_counts.select(HOLDER, "familia", "categoria", "inscritos")

    def matrix(self) -> DataFrame:
        """Return the model's count columns, the mean age and `EXTRA_MEMBER_COUNTS` per holder.

        Columns for infrequent categories are 0.
        """
        column_name = col("columna")
        count = col("inscritos")
        sums = conditional_sums(
            count, {name: column_name == name for name in self._model_columns}
        )
        # Every member is counted once per family, so the duplication doesn't affect the mean.
        mean_age = try_divide(F.sum("suma_edad"), F.sum("con_edad")).alias(MEAN_AGE)
        extra_counts = count_map(column_name, count, self.further_columns())
        by_holder = self._features.join_to(self._by_holder()).groupBy(HOLDER)
        return by_holder.agg(*sums, mean_age, extra_counts.alias(EXTRA_MEMBER_COUNTS))

    def further_columns(self) -> DataFrame:
        """Return `columna`, `familia` and `categoria` for each count in `EXTRA_MEMBER_COUNTS`."""
        return self._features.rows.filter(~col("columna").isin(self._model_columns))

    def _by_holder(self) -> DataFrame:
        return self._counts.filter(isnotnull(HOLDER))

    @cached_property
    def _features(self) -> LookupTable:
        category = col("categoria")
        is_omitted = self._by_family(lambda family: category.isin(*family.omitted))
        column_name = self._by_family(lambda family: family.column(category)).alias(
            "columna"
        )
        keys = ["familia", "categoria"]
        features = (
            self.support()
            .filter(col("frecuente") & ~is_omitted)
            .select(column_name, *keys)
        )
        return LookupTable(features, keys, likely_few=True)

    def _by_family(self, expr_fn: Callable[[CategoryFamily], Column]) -> Column:
        family_name = col("familia")
        return coalesce(
            *[when(family_name == f.name, expr_fn(f)) for f in self._families]
        )


def _members_with_holder(roster: DataFrame) -> DataFrame:
    return roster.withColumnRenamed("nombre_tomador", HOLDER).filter(isnotnull(HOLDER))


def mean_ages(roster: DataFrame) -> DataFrame:
    """Compute the mean member age per holder."""
    age = nan_as_null("edad_inscrito")
    return _members_with_holder(roster).groupBy(HOLDER).agg(avg(age).alias(MEAN_AGE))


def holder_plans(roster: DataFrame, stop_words: frozenset[str]) -> DataFrame:
    """Return each holder's distinct raw (plan, holder profession) pairs with cleaned labels."""
    pairs = _members_with_holder(roster).select(
        HOLDER, "plan_exequial", "profesion_tomador"
    )
    pairs = pairs.toDF(HOLDER, *PLAN_KEY)
    rows = pairs.distinct()
    for raw, (name, cleaner) in zip(
        PLAN_KEY, _plan_label_cleaners(stop_words).items(), strict=True
    ):
        rows = map_labels(
            rows.withColumn(name, col(raw)), name, cleaner, pairs.select(raw)
        )
    return rows


def _plan_label_cleaners(
    stop_words: frozenset[str],
) -> dict[str, Callable[[Column], Column]]:
    """Map each label column name to its cleaning function, in `PLAN_KEY` order."""
    compact = partial(compact_label, stop_words=stop_words)
    return {
        "nombre_plan": compact,
        "profesion_tomador": lambda raw: recode(compact(raw), {"": "noIdentificada"}),
    }


def summary(member_counts: MemberCounts) -> DataFrame:
    """Return `MemberCounts.matrix` with a `plausible` flag for each household."""
    return member_counts.matrix().withColumn("plausible", is_plausible_household())


def with_holder_features(
    rows: DataFrame, holders: LookupTable, stop_words: frozenset[str]
) -> DataFrame:
    """Join holder features to programs, producing one row per program and holder plan.

    Holders missing from the roster get the labels for a null plan and profession. If no member
    has an age, the mean age falls back to the holder's age.

    Args:
        rows: Programs with `tomador` and `edad`.
        holders: The output of `holder_plans` with the mean age and any other columns to join.
        stop_words: Words to remove when cleaning labels.
    """
    null_label = lit(None).cast("string")
    fallbacks = {
        name: cleaner(null_label)
        for name, cleaner in _plan_label_cleaners(stop_words).items()
    }
    fallbacks[MEAN_AGE] = col("edad")
    return holders.join_to(rows).withColumns(
        {name: coalesce(name, fallback) for name, fallback in fallbacks.items()}
    )


def holder_features(
    export: DataFrame, roster: DataFrame, stop_words: frozenset[str]
) -> DataFrame:
    """Return the plan, holder profession, locality and mean member age of each clean export row."""
    rows = programs.clean_export(export, ["fila", HOLDER, "edad", "localidad_venta"])
    with_locality = materialize(
        rows.select("fila", HOLDER, "edad", programs.sales_locality(stop_words))
    )
    holders = lookup_join(holder_plans(roster, stop_words), mean_ages(roster), [HOLDER])
    return with_holder_features(
        with_locality, LookupTable(holders, [HOLDER]), stop_words
    ).select(
        "fila", *PLAN_KEY, "nombre_plan", "profesion_tomador", "localidad", MEAN_AGE
    )


def running_totals(roster: DataFrame, stop_words: frozenset[str]) -> DataFrame:
    """Compute member count, mean age and plausibility per holder, with no support threshold.

    This is a single aggregation, so `roster` can be a streaming DataFrame.
    """
    kinship = when(isnotnull("sucursal_venta"), clean_text("parentesco", stop_words))
    return (
        _members_with_holder(roster)
        .withColumn("parentesco", kinship)
        .groupBy(HOLDER)
        .agg(
            F.count("*").alias("inscritos"),
            avg(nan_as_null("edad_inscrito")).alias(MEAN_AGE),
            *[
                count_if(col("parentesco") == name).alias(name)
                for name in SINGULAR_KINSHIPS
            ],
        )
        .withColumn("plausible", is_plausible_household())
    )
