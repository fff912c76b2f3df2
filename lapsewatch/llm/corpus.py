"""Corpus loading and document-level helpers shared by several operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    max_by,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
)

from lapsewatch.llm.columns import text_or_empty
from lapsewatch.operators.joins import LookupTable


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from a directory."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a table with few row groups across all cores. Larger tables are not shuffled."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    nonempty_partitions = docs.select(spark_partition_id()).distinct()
    if (
        len(docs.inputFiles()) > num_cores / 2
        or nonempty_partitions.count() > num_cores / 2
    ):
        return docs
    return docs.repartition(num_cores)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that tasks expect."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def estimate_total_bytes(docs: DataFrame, row_overhead: int) -> int:
    """Return the total size of all texts in bytes, plus `row_overhead` bytes per row."""
    return (
        docs.agg(
            F.sum(octet_length(text_or_empty()).cast("bigint") + row_overhead)
        ).first()[0]
        or 0
    )


def wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and nest all columns in a `row` struct to avoid column name collisions."""
    return docs.select("doc_id", struct("*").alias("row"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each `doc_id`. All rows with a null id are kept.

    Ties go to the row whose JSON sorts last. Only the texts of duplicate ids are shuffled.
    """
    duplicate_counts = (
        docs.groupBy("doc_id").count().filter("doc_id IS NOT NULL AND count > 1")
    )
    duplicate_ids = LookupTable(duplicate_counts.select("doc_id"), ["doc_id"])
    if duplicate_ids.rows.isEmpty():
        return docs
    wrapped = docs.select("doc_id", text_or_empty(), struct("*").alias("row"))
    max_row = max_by("row", struct("text", to_json("row"))).alias("row")
    deduplicated = duplicate_ids.join_to(wrapped, "semi").groupBy("doc_id").agg(max_row)
    return (
        duplicate_ids.join_to(wrapped, "anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
