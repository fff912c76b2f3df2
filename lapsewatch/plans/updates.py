"""Merge the initial export with incremental updates.

The initial export has a null `fecha_corte`; updates contain only new and changed programs. Each
`merge_` function is commutative, associative and idempotent over exports, so late-arriving and
duplicate deliveries are safe.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lapsewatch.operators.dedup import first_per_key, last_per_key
from lapsewatch.operators.joins import LookupTable, lookup_join
from lapsewatch.plans.features import program_digests
from lapsewatch.plans.programs import (
    CODE,
    PROGRAM_KEY,
    application_order,
    earliest_applications,
)

CUTOFF = "fecha_corte"
KEPT = "kept"
INSERTED = "inserted"
REPLACED = "replaced"


def initial_export_as_update(export: DataFrame) -> DataFrame:
    """Add a null cutoff date so the initial export matches the update schema."""
    return export.withColumn(CUTOFF, lit(None).cast("date"))


def prepare_for_merge(export: DataFrame) -> DataFrame:
    """Drop an export's rows with a null program code and set the pre-merge action (`accion`)."""
    action = when(isnull(CUTOFF), KEPT).otherwise(INSERTED)
    return export.filter(isnotnull(CODE)).withColumn("accion", action)


def unmergeable(export: DataFrame) -> DataFrame:
    """Return an export's distinct rows with a null program code."""
    return export.filter(isnull(CODE)).distinct()


def program_rows(export: DataFrame) -> DataFrame:
    """Build the current program rows, with all columns, from a single export."""
    rows = prepare_for_merge(export)
    return earliest_applications(rows, rows.columns)


def full_program_rows(export: DataFrame) -> DataFrame:
    """Compute `program_rows` for a full export, whose size justifies an extra scan of the keys.

    The scan finds duplicate keys. If there are few, only their rows' payloads are shuffled.
    """
    rows = prepare_for_merge(export)
    keyed_rows = rows.withColumn("key", xxhash64(*PROGRAM_KEY))
    duplicate_keys = keyed_rows.groupBy("key").count().filter("count > 1")
    duplicate_lookup = LookupTable(duplicate_keys, ["key"], likely_few=True)
    if not duplicate_lookup.is_small:
        return program_rows(export)
    deduplicated = earliest_applications(
        duplicate_lookup.join_to(keyed_rows, "semi"), rows.columns
    )
    return deduplicated.unionByName(
        duplicate_lookup.join_to(keyed_rows, "anti").drop("key")
    )


def digest_rows(export: DataFrame) -> DataFrame:
    """Return `program_rows` reduced to the fields required by the feature table."""
    return program_digests(prepare_for_merge(export), also=[CUTOFF, "accion"])


def merge_programs(rows: DataFrame) -> DataFrame:
    """Merge several exports' `program_rows` or `digest_rows`, keeping each code's latest export.

    The latest export replaces all older rows for the code, regardless of status. `accion` records
    whether the code appears only in the initial export, only in updates, or in both. The statuses
    to keep are computed on a narrow projection, so payloads are shuffled and sorted only once.
    """
    in_initial_export = col("accion") != INSERTED
    statuses = rows.select(
        *PROGRAM_KEY, CUTOFF, in_initial_export.alias("was_in_first")
    )
    latest_cutoffs = statuses.groupBy(CODE).agg(
        F.max(CUTOFF).alias("newest"), bool_or("was_in_first").alias("replaces")
    )
    join_key = struct(*PROGRAM_KEY).alias("key")
    action = (
        when(isnull(CUTOFF), KEPT).when(col("replaces"), REPLACED).otherwise(INSERTED)
    )
    current_keys = (
        lookup_join(statuses, latest_cutoffs, [CODE])
        .filter(col(CUTOFF).eqNullSafe(col("newest")))
        .groupBy(join_key)
        .agg(F.max(action).alias("accion"), F.max("newest").alias("newest"))
    )
    joined = rows.drop("accion").select("*", join_key).join(current_keys, "key")
    latest = joined.filter(col(CUTOFF).eqNullSafe(col("newest")))
    return first_per_key(latest, ["key"], application_order(["fila"])).select(
        rows.columns
    )


def status_runs(export: DataFrame) -> DataFrame:
    """Build the status history from a single export, with one open version per program code.

    `vistas` lists the export date and row of each observation in a version, so a late-arriving
    export can still split that version.
    """
    return _status_per_export(export).select(
        CODE,
        lit(1).alias("version"),
        "estado_actual",
        array(struct(CUTOFF, "fila")).alias("vistas"),
        col(CUTOFF).alias("desde"),
        lit(None).cast("date").alias("hasta"),
        lit(True).alias("vigente"),
    )


def merge_status_runs(runs: DataFrame) -> DataFrame:
    """Merge several exports' `status_runs` into one SCD Type 2 history.

    Each status change starts a new `version`. The windows process one row per code and export.
    """
    cutoff_window = Window.partitionBy(CODE).orderBy(CUTOFF)
    status = struct("estado_actual")
    next_start = lead("desde").over(Window.partitionBy(CODE).orderBy("version"))
    return (
        _status_per_export(runs.select(CODE, "estado_actual", inline("vistas")))
        .withColumn("starts_run", ~status.eqNullSafe(lag(status).over(cutoff_window)))
        .withColumn("version", count_if("starts_run").over(cutoff_window).cast("int"))
        .groupBy(CODE, "version", "estado_actual")
        .agg(sort_array(collect_list(struct(CUTOFF, "fila"))).alias("vistas"))
        .withColumn("desde", col("vistas")[0][CUTOFF])
        .withColumn("hasta", next_start)
        .withColumn("vigente", isnull("hasta"))
    )


def _status_per_export(rows: DataFrame) -> DataFrame:
    """Return the status from the last row for each program code and export."""
    keyed_rows = rows.filter(isnotnull(CODE)).select(
        CODE, CUTOFF, "fila", "estado_actual"
    )
    return last_per_key(keyed_rows, [CODE, CUTOFF], ["fila"])
