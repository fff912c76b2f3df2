"""Historical churn queries for management reports."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.plans import neighbourhoods, portfolio
from lapsewatch.sources.tables import Tables


def cancellation_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate cancellations and lost fees by year and reason."""
    return portfolio.cancellations_by_reason(
        Tables(spark, folder).read("program_export")
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-by-month retention for each monthly cohort of new programs."""
    return portfolio.cohort_retention(Tables(spark, folder).read("program_export"))


def monthly_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly counts of new, cancelled and active programs, with the churn rate."""
    return portfolio.monthly_movements(Tables(spark, folder).read("program_export"))


def churn_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute churn rates by locality, plan and number of pets, with all subtotals."""
    return portfolio.churn_by_segment(Tables(spark, folder).read("prepared_features"))


def program_neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each program's coordinates, with fees and cancellations within a 250-metre radius."""
    tables = Tables(spark, folder)
    return neighbourhoods.neighbourhood_features(
        tables.read("program_export"), tables.stop_words()
    )


def tenure_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the survival curve of program tenure for each plan."""
    return portfolio.survival_by_plan(Tables(spark, folder).read("prepared_features"))
