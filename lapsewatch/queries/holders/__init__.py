"""Queries about program holders, both individuals and companies."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.model.linkage import link_holders
from lapsewatch.model.resolution import resolve_holders
from lapsewatch.plans import holders, sketches
from lapsewatch.sources.tables import Tables


def holder_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the export and roster records for each holder name."""
    tables = Tables(spark, folder)
    return holders.audit_holder_links(
        tables.read("program_export"), tables.read("member_roster")
    )


def fuzzy_holder_match(spark: SparkSession, folder: str) -> DataFrame:
    """Find roster names within edit distance 1 of each holder that has no exact match."""
    tables = Tables(spark, folder)
    return holders.suggest_name_matches(
        tables.read("program_export"), tables.read("member_roster")
    )


def holder_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster export rows into customers by shared names and document IDs."""
    return holders.identity_clusters(Tables(spark, folder).read("program_export"))


def holder_match_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the match probability for pairs of holder profiles sharing a name or document ID."""
    tables = Tables(spark, folder)
    pairs, _ = link_holders(tables.read("program_export"), tables.stop_words())
    return pairs


def resolved_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve holder profiles to customers by transitively linking matches with probability >= 90%."""
    tables = Tables(spark, folder)
    return resolve_holders(tables.read("program_export"), tables.stop_words()).customers


def holder_winback(spark: SparkSession, folder: str) -> DataFrame:
    """Find the same holder's next program application after each cancellation."""
    return holders.winbacks(Tables(spark, folder).read("program_export"))


def approx_category_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct holder count per profession and kinship."""
    tables = Tables(spark, folder)
    return sketches.approx_holders_per_category(
        tables.read("member_roster"), tables.stop_words()
    )


def approx_heavy_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Find the holder names, usually companies, that account for at least 1% of the roster."""
    return sketches.heavy_hitter_holders(Tables(spark, folder).read("member_roster"))
