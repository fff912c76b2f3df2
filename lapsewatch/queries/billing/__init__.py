"""Line-level and aggregate queries for invoices and collection attempts."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.plans import attempts, invoices
from lapsewatch.sources.tables import Tables


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per invoice."""
    return invoices.lines(_read_program_export(spark, folder))


def collection_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per valid collection attempt."""
    return attempts.lines(_read_program_export(spark, folder))


def monthly_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate billed amounts and discounts by month and program type."""
    return invoices.monthly_totals(_read_program_export(spark, folder))


def invoice_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoices with inconsistent amounts, billing periods or installment numbers."""
    return invoices.violations(_read_program_export(spark, folder))


def billing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in invoice coverage over each program's lifetime."""
    return invoices.coverage_gaps(_read_program_export(spark, folder))


def fee_changes_before_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fee change and whether the program was cancelled within 90 days."""
    return invoices.fee_changes(_read_program_export(spark, folder))


def attempt_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of the lag from due date to collection attempt, per outcome."""
    return attempts.lag_distribution(_read_program_export(spark, folder))


def collection_success_by_locality(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate collection outcomes by sales locality and month."""
    return attempts.success_by_locality(
        _read_program_export(spark, folder), Tables(spark, folder).stop_words()
    )


def failed_attempt_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each program's longest and current streak of failed collection attempts."""
    return attempts.failure_streaks(_read_program_export(spark, folder))


def invoice_collection_status(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each invoice's collection as successful, failed or never attempted."""
    return attempts.invoice_outcomes(_read_program_export(spark, folder))


def _read_program_export(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).read_spread("program_export")
