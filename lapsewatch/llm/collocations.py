"""Extract collocations: phrases whose parts rarely occur without each other."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from lapsewatch.llm.phrase_counts import (
    count_frequent_phrases,
    build_chunk_dictionary,
    count_words_by_language,
)
from lapsewatch.llm.stages import staged, store, store_result
from lapsewatch.operators.joins import LookupTable, lookup_join

MAX_SCORE = 1_000_000

_PHRASE_KEYS = ["lang", "phrase"]
# Maximum number of buckets whose top rows are merged in one ranking step.
_FAN_IN = 64


@dataclass(frozen=True)
class CollocationConfig:
    """Candidate thresholds and result limit for collocation extraction.

    Attributes:
        max_words: Maximum phrase length in words. The minimum is two.
        min_count: Minimum count within a language for a phrase to be a candidate.
        absorbing_percent: A candidate is dropped if a longer one containing it has at least this
            percentage of its count.
        per_language: Number of candidates to return per language.
    """

    max_words: int = 3
    min_count: int = 10
    absorbing_percent: int = 50
    per_language: int = 2000

    def __post_init__(self) -> None:
        if self.max_words < 2:
            raise ValueError("a collocation has at least two words")


def find_top_collocations(
    docs_df: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top collocations per language, using exact counts over the full corpus.

    A phrase with count `a` is split in two where `cohesion_score` is lowest, taking the first split
    on ties. Its parts have counts `l` and `r`. See `phrase_counts` for how text is tokenized.

    Only `text` and `lang` are read. Null text is treated as empty and a null language as `und`.
    Duplicate rows are counted each time, and empty input returns no rows. A task needs about 200
    bytes of memory per word of its longest text.

    Returns:
        `lang`; a 1-based `rank`, ordered by `score` descending, `a` descending, then the bytes of
        `phrase`; `a`, `l` and `r`; and `n`, the language's total word count.
    """

    def compute_collocations() -> DataFrame:
        with staged(
            build_chunk_dictionary(docs_df, config.max_words - 1)
        ) as dictionary_df:
            word_totals = LookupTable(count_words_by_language(dictionary_df), ["lang"])
            counts_df = store(
                count_frequent_phrases(
                    dictionary_df, config.max_words, config.min_count
                )
            )
        scored_df = _with_min_cohesion(
            store(_drop_subsumed_phrases(counts_df, config)), counts_df
        )
        ranked_df = word_totals.join_to(
            store(_top_k_per_language(scored_df, config.per_language)), "inner"
        )
        return ranked_df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

    return store_result(docs_df.sparkSession, compute_collocations)


def cohesion_score(joint: Column, left: Column, right: Column) -> Column:
    """Return floor(`MAX_SCORE` * joint^2 / (left * right)), exact for counts below 10^16."""
    joint, left, right = (
        count.cast("decimal(19, 0)") for count in (joint, left, right)
    )
    return call_function("div", joint * joint * MAX_SCORE, left * right)


def _drop_subsumed_phrases(
    counts_df: DataFrame, config: CollocationConfig
) -> DataFrame:
    """Drop candidates subsumed by a longer one. Return `lang`, `phrase`, `words` and count `a`.

    A phrase is at least as frequent as any phrase containing it, so it is enough to check phrases
    that are one word longer.
    """
    word_count = size(split("phrase", " ")).alias("words")
    candidates_df = counts_df.select(
        *_PHRASE_KEYS, word_count, col("count").alias("a")
    ).filter("words > 1")
    subphrases = expr(
        "transform(array(words - 1, 1 - words), n -> substring_index(phrase, ' ', n))"
    )
    subphrases_df = candidates_df.filter("words > 2").select(
        "lang", explode(subphrases).alias("phrase"), "a"
    )
    longer_counts_df = subphrases_df.groupBy(_PHRASE_KEYS).agg(
        F.max("a").alias("longer")
    )
    is_subsumed = 100 * col("longer") >= config.absorbing_percent * col("a")
    return (
        lookup_join(candidates_df, longer_counts_df, _PHRASE_KEYS)
        .filter(~is_subsumed.eqNullSafe(True))
        .drop("longer")
    )


def _with_min_cohesion(candidates_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Add `score`, `l` and `r` for each candidate's lowest-scoring split.

    Every part of a candidate is itself frequent, so it is always present in `counts_df`.
    """
    part_counts = LookupTable(
        counts_df.withColumnRenamed("phrase", "part"), ["lang", "part"], stored=True
    )
    splits_df = candidates_df.withColumn(
        "k", explode(sequence(lit(1), col("words") - 1))
    )
    sides_df = splits_df.withColumn(
        "taken", explode(array("k", col("k") - col("words")))
    )
    side_counts_df = part_counts.join_to(
        sides_df.withColumn("part", expr("substring_index(phrase, ' ', taken)"))
    )

    def collect_side_counts(is_left: bool) -> Column:
        side_count = when((col("taken") > 0) == is_left, struct("k", "count"))
        return sort_array(collect_list(side_count))

    def score_split(left: Column, right: Column) -> Column:
        score = cohesion_score(col("a"), left["count"], right["count"]).alias("score")
        return struct(
            score, left["k"], left["count"].alias("l"), right["count"].alias("r")
        )

    grouped_df = side_counts_df.groupBy(*_PHRASE_KEYS, "a").agg(
        collect_side_counts(True).alias("lefts"),
        collect_side_counts(False).alias("rights"),
    )
    min_split_df = grouped_df.withColumn(
        "cut", array_min(zip_with("lefts", "rights", score_split))
    )
    return min_split_df.select(*_PHRASE_KEYS, "a", "cut.l", "cut.r", "cut.score")


def _top_k_per_language(scored_df: DataFrame, k: int) -> DataFrame:
    """Return the top `k` rows per `lang` with their `rank`.

    Rows are ranked in stages over hash buckets so that no task processes an entire language.
    """
    sort_keys = [
        (-col("score")).alias("lower"),
        (-col("a")).alias("rarer"),
        col("phrase"),
    ]
    num_buckets = int(scored_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while num_buckets > 1:
        bucket_window = Window.partitionBy(
            "lang", pmod(xxhash64("phrase"), lit(num_buckets))
        )
        ranked_df = scored_df.withColumn(
            "place", row_number().over(bucket_window.orderBy(*sort_keys))
        )
        scored_df = ranked_df.filter(col("place") <= k)
        num_buckets = -(-num_buckets // _FAN_IN)
    entries = sort_array(collect_list(struct(*sort_keys, "a", "l", "r", "score")))
    top_k_df = scored_df.groupBy("lang").agg(F.slice(entries, 1, k).alias("best"))
    exploded_df = top_k_df.select("lang", posexplode("best").alias("index", "entry"))
    return exploded_df.select(
        "lang", (col("index") + 1).cast("bigint").alias("rank"), "entry.*"
    )
