"""Build the feature table, with one row per program, full status, plan and holder's profession.

In the first stage, `program_digests` and `build_holder_profiles` each reduce one raw table to a
small fraction of its size. In the second, `build_program_features` and `build_feature_table` run
the steps that depend on all programs: the snapshot, the means and the frequency thresholds.
Incremental updates only need to run the first stage on new rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by, when

from lapsewatch import schemas
from lapsewatch.functions.payloads import invoice_totals
from lapsewatch.functions.values import in_open_range
from lapsewatch.operators.categories import pool_rare_values, expand_count_map
from lapsewatch.operators.joins import LookupTable, lookup_join
from lapsewatch.operators.means import with_group_means
from lapsewatch.plans import attempts, households, invoices, programs
from lapsewatch.plans.households import EXTRA_MEMBER_COUNTS, HOLDER, MEAN_AGE, PLAN_KEY
from lapsewatch.plans.programs import (
    CODE,
    EXPORT_POSITION,
    FEE_COLUMNS,
    HOUSEHOLD_SIZE_COLUMNS,
    PROGRAM_KEY,
)
from lapsewatch.schemas import CATEGORICAL_FEATURES, require_columns
from lapsewatch.session import run_concurrently
from lapsewatch.settings import FeatureSettings
from lapsewatch.storage.scratch import materialize

# Natural key of a feature row. Unlike the row position, it is stable across exports, which keeps
# the row's train/test assignment stable too.
ROW_KEY = (*PROGRAM_KEY, *PLAN_KEY)

# Columns present in every feature table, besides the export row's position and full status.
FIXED_COLUMNS = (
    *PLAN_KEY,
    CODE,
    "estado",
    HOLDER,
    "id_tomador",
    "profesion_tomador",
    *CATEGORICAL_FEATURES,
    "edad",
    "dia_pago_cuota",
    "duracion",
    "prom_perc_desc",
    MEAN_AGE,
    "valor_ultima_cuota",
    "cambio_cuota",
    "q_facturas",
    "q_desc_otorgado",
    *attempts.COMMENT_COLUMNS.values(),
)

_DIGEST_COLUMNS = (
    *(name for name in programs.CLEAN_COLUMNS if name not in EXPORT_POSITION),
    "localidad_venta",
    "defecto",
    "facturas",
    "comentarios",
)


class FeatureTable(NamedTuple):
    """Feature rows and metadata for their extra count columns.

    Attributes:
        features: The feature rows. Intermediate tables hold extra counts in one map column per
            source, so that no join or aggregation depends on how many there are.
        columns: Each extra count's name (`columna`), and the `familia` and `categoria` it counts.
    """

    features: DataFrame
    columns: DataFrame


def get_row_key(features: DataFrame) -> Sequence[str]:
    """Return `ROW_KEY` for tables built by this module, or `fila` for externally prepared ones."""
    return ROW_KEY if set(ROW_KEY) <= set(features.columns) else ("fila",)


def program_digests(
    export: DataFrame,
    position: Sequence[str] = EXPORT_POSITION,
    also: Sequence[str] = (),
) -> DataFrame:
    """Parse and deduplicate the export, reducing each payload to the totals used by features.

    Invalid rows are kept because they affect the snapshot, but their payloads aren't decoded.
    The columns in `also` are passed through.
    """
    sheet_columns = [column.name for column in schemas.PROGRAM_SHEET_COLUMNS]
    require_columns(
        export,
        [*position, *sheet_columns, schemas.OVERFLOW_COLUMN],
        "the program export",
    )
    is_valid = isnull("defecto")
    parsed = programs.parse_export(export).withColumns(
        {
            "facturas": when(is_valid, invoice_totals("cuotas")),
            "comentarios": when(
                is_valid, attempts.extract_comments("gestiones_recaudo")
            ),
        }
    )
    return programs.earliest_applications(parsed, [*_DIGEST_COLUMNS, *also], position)


def build_holder_profiles(
    roster: DataFrame,
    stop_words: frozenset[str],
    settings: FeatureSettings = FeatureSettings(),
) -> FeatureTable:
    """Build one row per holder and plan, with the holder's mean age and frequent category counts.

    An implausible household gets a single row with a null plan. Its programs are dropped later,
    and such a holder, typically a company, has many plans that would fan out the join.
    """
    _require_roster_columns(roster)

    def summarize_households() -> tuple[LookupTable, DataFrame]:
        member_counts = households.MemberCounts(roster, stop_words, settings)
        return (
            LookupTable(households.summary(member_counts), [HOLDER]),
            member_counts.further_columns(),
        )

    (holder_lookup, extra_columns), plans = run_concurrently(
        roster.sparkSession,
        [
            summarize_households,
            lambda: materialize(households.holder_plans(roster, stop_words)),
        ],
    )
    plausible_df = holder_lookup.join_to(plans).filter("plausible")
    implausible_df = holder_lookup.rows.filter("NOT plausible")
    profiles = plausible_df.unionByName(implausible_df, allowMissingColumns=True).drop(
        "plausible"
    )
    return FeatureTable(profiles, extra_columns)


def repair_programs(digests: DataFrame) -> DataFrame:
    """Return valid rows that have a household size, with fees and tenure imputed."""
    with_means = with_group_means(
        programs.filter_repairable(digests),
        HOUSEHOLD_SIZE_COLUMNS,
        [*FEE_COLUMNS, "dias"],
    )
    imputed = programs.with_tenure_imputed(programs.with_fees_imputed(with_means))
    return invoices.with_fee_change(imputed)


def invoiced_comment_counts(export: DataFrame) -> DataFrame:
    """Count attempts per invoiced program and comment, to determine which comments are rare."""
    billing = _filter_usable_programs(program_digests(export)).select(
        CODE, "facturas", "comentarios"
    )
    counts = _billed_comment_counts(materialize(billing))
    return materialize(counts.select(CODE, "comentario", "gestiones"))


def _filter_usable_programs(digests: DataFrame) -> DataFrame:
    return programs.sound(digests).filter(programs.has_household_size())


def _billed_comment_counts(usable_df: DataFrame) -> DataFrame:
    """Count attempts per invoiced program and comment, and join the program's discount features."""
    return attempts.comment_counts(usable_df).join(
        invoices.aggregate_discounts_by_program(usable_df), CODE
    )


def _has_usable_fee(settings: FeatureSettings) -> Column:
    return in_open_range(col("valor_ultima_cuota"), 0, settings.fee_limit)


def build_program_features(
    digests: DataFrame,
    stop_words: frozenset[str],
    settings: FeatureSettings = FeatureSettings(),
    position: Sequence[str] = EXPORT_POSITION,
) -> FeatureTable:
    """Build the export-only features for the usable rows of materialized `digests`."""

    def build_billing_features() -> tuple[LookupTable, DataFrame]:
        counts = materialize(_billed_comment_counts(_filter_usable_programs(digests)))
        frequent_lookup = attempts.frequent_comments(counts, settings.comment_share)
        billing_lookup = LookupTable(
            attempts.pivot_comment_counts(counts, frequent_lookup), [CODE]
        )
        return billing_lookup, attempts.further_columns(frequent_lookup)

    imputed, (billing_lookup, extra_columns) = run_concurrently(
        digests.sparkSession, [lambda: repair_programs(digests), build_billing_features]
    )
    # Drop unusable fees only after computing the means and thresholds that include them.
    usable_df = imputed.filter(_has_usable_fee(settings))
    with_locality = programs.with_sales_locality(usable_df, stop_words, digests)
    output_cols = {*position, *ROW_KEY, *FIXED_COLUMNS}
    projected = with_locality.select(
        [name for name in with_locality.columns if name in output_cols]
    )
    return FeatureTable(
        billing_lookup.join_to(projected, "inner", digests), extra_columns
    )


def build_feature_table(
    program_features: FeatureTable,
    profiles: FeatureTable,
    stop_words: frozenset[str],
    settings: FeatureSettings = FeatureSettings(),
    position: Sequence[str] = EXPORT_POSITION,
) -> FeatureTable:
    """Join program features to materialized holder profiles and drop implausible households.

    Returns:
        The `position` columns, the full status, `FIXED_COLUMNS`, and one count column for each
        additional frequent comment, profession and kinship.
    """
    holder_lookup = LookupTable(profiles.features, [HOLDER], stored=True)
    joined = households.with_holder_features(
        program_features.features, holder_lookup, stop_words
    )
    plausible_df = joined.fillna(0, schemas.HOUSEHOLD_COUNT_COLUMNS).filter(
        households.is_plausible_household()
    )
    output_cols = dict.fromkeys(
        [*position, "estado_actual", *FIXED_COLUMNS, *joined.columns]
    )
    valid_df = materialize(plausible_df.select(*output_cols))
    features = pool_rare_values(valid_df, CATEGORICAL_FEATURES, settings.category_share)
    features = expand_count_map(
        features, attempts.EXTRA_COMMENT_COUNTS, program_features.columns
    )
    features = expand_count_map(features, EXTRA_MEMBER_COUNTS, profiles.columns)
    return FeatureTable(
        features, program_features.columns.unionByName(profiles.columns)
    )


def build(
    export: DataFrame,
    roster: DataFrame,
    stop_words: frozenset[str],
    settings: FeatureSettings = FeatureSettings(),
    position: Sequence[str] = EXPORT_POSITION,
) -> FeatureTable:
    """Build the feature table from a raw export and roster. `position` identifies export rows."""
    _require_roster_columns(roster)
    digests = program_digests(export, position)

    def run_program_stage() -> FeatureTable:
        return build_program_features(
            materialize(digests), stop_words, settings, position
        )

    def run_holder_stage() -> FeatureTable:
        profiles, extra_columns = build_holder_profiles(roster, stop_words, settings)
        return FeatureTable(materialize(profiles), extra_columns)

    stage_outputs = run_concurrently(
        export.sparkSession, [run_program_stage, run_holder_stage]
    )
    return build_feature_table(*stage_outputs, stop_words, settings, position)


def exclusion_reasons(
    export: DataFrame,
    roster: DataFrame,
    stop_words: frozenset[str],
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Return each excluded export row (`fila`) with the first rule it fails (`motivo`)."""
    # Collection attempts never exclude a row, so skip reading them.
    without_attempts = export.withColumn("gestiones_recaudo", lit(None).cast("string"))
    digests = materialize(program_digests(without_attempts))

    def find_implausible_holders() -> LookupTable:
        kinship_counts = households.MemberCounts(
            roster, stop_words, settings, [households.KINSHIP]
        )
        counts = kinship_counts.matrix().select(HOLDER, *households.SINGULAR_KINSHIPS)
        return LookupTable(
            counts.filter(~households.is_plausible_household()), [HOLDER]
        )

    def find_invoiced_programs() -> DataFrame:
        discounts = invoices.aggregate_discounts_by_program(
            _filter_usable_programs(digests)
        )
        return lookup_join(
            repair_programs(digests), discounts.select(CODE), [CODE], "semi"
        )

    invoiced_df, implausible_lookup = run_concurrently(
        export.sparkSession, [find_invoiced_programs, find_implausible_holders]
    )

    # Each stage labels its rows with the reason that applies if it is the last stage they reach.
    stages = [
        (export, lit("duplicate")),
        (
            digests,
            when(isnotnull("defecto"), col("defecto"))
            .when(~programs.has_household_size(), "no_household_size")
            .otherwise("no_invoices"),
        ),
        (
            implausible_lookup.join_to(invoiced_df),
            when(~_has_usable_fee(settings), "fee_range").when(
                ~households.is_plausible_household(), "household"
            ),
        ),
    ]
    export_reasons, digest_reasons, invoiced_reasons = (
        df.select("fila", lit(stage).alias("stage"), reason.alias("motivo"))
        for stage, (df, reason) in enumerate(stages)
    )
    reasons_by_row = (
        export_reasons.union(digest_reasons).union(invoiced_reasons).groupBy("fila")
    )
    return reasons_by_row.agg(max_by("motivo", "stage").alias("motivo")).filter(
        isnotnull("motivo")
    )


def category_support(
    export: DataFrame,
    roster: DataFrame,
    stop_words: frozenset[str],
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Return the support and minimum support threshold of each comment, profession and kinship."""
    comment_counts, member_counts = run_concurrently(
        export.sparkSession,
        [
            lambda: invoiced_comment_counts(export),
            lambda: households.MemberCounts(roster, stop_words, settings),
        ],
    )
    return attempts.comment_support(comment_counts, settings.comment_share).unionByName(
        member_counts.support()
    )


def _require_roster_columns(roster: DataFrame) -> None:
    require_columns(
        roster, schemas.TABLE_SCHEMAS["member_roster"].names, "the member roster"
    )
