"""Predefined queries that each apply one operator to a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)
from tokenizers import Tokenizer

from lapsewatch.llm import (
    hamming_search,
    packing,
    passages,
    pii,
    quality,
    quotations,
    simhash,
)
from lapsewatch.llm.byte_bpe import ByteBpe
from lapsewatch.llm.collocations import find_top_collocations
from lapsewatch.llm.corpus import read_table, repartition_if_small
from lapsewatch.llm.exact_copies import find_exact_duplicates
from lapsewatch.llm.katz import KatzModel
from lapsewatch.llm.periodic_runs import Run, find_runs, strongest_run
from lapsewatch.llm.tokenizing import get_vocabulary_path
from lapsewatch.llm.toxicity import ToxicityModel

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
BASE_PII_KINDS = ("email", "ip", "card", "phone")
TOXICITY_THRESHOLD = 0.7
MODEL_ORDER = 3
NUM_NEIGHBORS = 10
QUERY_EVERY = 50


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the `held_out` third's labels."""
    docs = read_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out(3))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(repartition_if_small(docs)).select(
        "doc_id", _is_held_out(3), "score", predicted
    )


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation message with quoted text removed, threaded after its parent."""
    return quotations.build_reply_threads(
        repartition_if_small(read_table(spark, data_dir, "conversations"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 or more words that exactly or nearly duplicate an earlier document."""
    return passages.find_repeated_passages(_read_documents(spark, data_dir))


def hamming_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors by sign bits for each embedding with an id divisible by 50."""
    code = hamming_search.sign_codes(col("embedding")).alias("code")
    codes = read_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"), code
    )
    queries = codes.filter(col("id") % QUERY_EVERY == 0)
    return hamming_search.find_nearest_neighbors(queries, codes, NUM_NEIGHBORS)


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model fit without the `held_out` fifth."""
    docs = _read_documents(spark, data_dir)
    train_docs = docs.filter(~_is_held_out(5))
    held_out_docs = docs.filter(_is_held_out(5))
    model, scores = KatzModel.fit_and_score(train_docs, held_out_docs, MODEL_ORDER)
    return scores.select(
        "doc_id",
        _is_held_out(5),
        "n_tokens",
        "n_known",
        lit(model.statistics[0].total).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and line metrics, and whether it passes the quality filter."""
    return quality.evaluate_quality(_read_documents(spark, data_dir)).drop(
        "text", "clean_text"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII `spans`, with counts and a digest for `BASE_PII_KINDS`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return pii.find_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ],
        sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(_read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in a training sequence and its token ids' CRC-32."""
    pieces = pack_for_training(read_table(spark, data_dir, "documents"))
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokenizer = ByteBpe.from_ranks(get_vocabulary_path(BYTE_RANKS))
    return tokenizer.decode(tokenizer.encode(_read_documents(spark, data_dir))).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("bytes", 256).alias("decoded_sha256"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring whitespace."""
    groups = find_exact_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's number of periodic runs and the run with the most periods."""
    return summarize_runs(_read_documents(spark, data_dir))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two or three words for each language."""
    docs = read_table(spark, data_dir, "documents").select("text", "lang")
    return find_top_collocations(repartition_if_small(docs))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Summarize `find_runs` as the strongest run and digests of all runs and the collapsed text."""

    def format_run(run: Column) -> Column:
        return concat(concat_ws(",", *[run[name] for name in Run._fields]), lit("\n"))

    return (
        find_runs(docs)
        .withColumn("best", strongest_run(col("runs")))
        .select(
            "doc_id",
            size("runs").cast("bigint").alias("n_runs"),
            "best.*",
            expr("1000 * best.length DIV best.period").alias("exponent_milli"),
            sha2(array_join(transform("runs", format_run), ""), 256).alias(
                "runs_sha256"
            ),
            sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Run `packing.pack` with the production vocabulary, for sequences of up to 2,048 tokens."""
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(PACKING_VOCABULARY)))
    return packing.pack(docs, tokenizer, END_OF_DOCUMENT_ID)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _is_held_out(n_folds: int) -> Column:
    """Return whether a row's id hashes to fold 1 of `n_folds`. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1).alias("held_out")
    )
