"""Queries that apply incremental monthly exports to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.jobs import updates
from lapsewatch.plans.households import PLAN_KEY
from lapsewatch.plans.programs import CODE, PROGRAM_KEY
from lapsewatch.session import run_concurrently
from lapsewatch.sources.tables import Tables
from lapsewatch.storage.scratch import new_scratch_path


def merge_program_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all export batches and return the latest record for each program."""
    batches = _load_all_deliveries(Tables(spark, folder))
    current = updates.merge_exports(
        spark, batches, new_scratch_path(spark, "current")
    ).read()
    return current.select(
        *PROGRAM_KEY,
        "fecha_corte",
        "fila",
        "fecha_rescindido",
        "valor_ultima_cuota",
        "accion",
    )


def status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each program's status history (SCD Type 2), using export dates as validity bounds."""
    batches = _load_all_deliveries(Tables(spark, folder))
    history = updates.extend_history(
        spark, batches, new_scratch_path(spark, "history")
    ).read()
    return history.select(CODE, "version", "estado_actual", "desde", "hasta", "vigente")


def refresh_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table from the initial export, apply updates and return main columns."""
    tables = Tables(spark, folder)
    export, roster, stop_words = tables.raw_inputs()
    store = updates.FeatureStore(spark, new_scratch_path(spark, "store"), stop_words)
    store.create(export, roster)
    return store.refresh(
        updates.build_incremental_batches(tables.read("program_updates"))
    ).select(
        *PROGRAM_KEY,
        *PLAN_KEY,
        "estado",
        "q_personas",
        "localidad",
        "nombre_plan",
        "duracion",
        "valor_ultima_cuota",
        "q_facturas",
        "prom_perc_desc",
        "gestion_exitosa",
        "gestion_no_ejecutada",
    )


def _load_all_deliveries(tables: Tables) -> list[updates.ExportBatch]:
    initial_batch, incremental_batches = run_concurrently(
        tables.spark,
        [
            lambda: updates.build_initial_batch(tables.read("program_export")),
            lambda: updates.build_incremental_batches(tables.read("program_updates")),
        ],
    )
    return [initial_batch, *incremental_batches]
