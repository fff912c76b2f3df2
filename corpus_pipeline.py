"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All but the
last preserve the input columns. This module belongs to `lapsewatch.llm`, whose operators document
how they handle nulls, empty and very long texts, and duplicate rows. Every stage returns an empty
table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lapsewatch.llm import passages, pii, quality, simhash
from lapsewatch.llm.corpus import read_table, repartition_if_small
from lapsewatch.llm.queries import pack_for_training
from lapsewatch.llm.stages import store_result


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty documents."""
    return _recompute_n_chars(quality.keep_good_documents(repartition_if_small(docs)))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each SimHash cluster, one row per id, and all rows with a null id."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each passage of 50+ words only in its first document, and drop documents left empty."""
    return _recompute_n_chars(passages.remove_repeated_passages(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder naming its type. No rows are dropped."""
    return _recompute_n_chars(pii.mask_pii(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the distinct rows and pack their chunks into sequences of up to 2,048 tokens."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result as Parquet for the next stage.

    Once a stage's result is written, its input and its own intermediate tables are removed.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream, (_, stage) = stages
        return store_result(spark, lambda: stage(spark, run_stages(upstream), sf_dir))

    return run_stages(STAGES)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("bigint"))
