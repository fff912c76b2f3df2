"""Substring deduplication: find exact or near-duplicate passages from earlier documents.

1. Use compact windows to give every passage one MinHash signature per hash function. Keep only the
   text segments whose signatures and shingles recur; see `stretches`.
2. Deduplicate identical segments, keeping the one from the earliest document.
3. Align each window with the first window that has the same signature. An interval join keeps the
   passages where enough hash functions agree on the alignment, and these are verified at every
   length.
4. The first candidate source may contain only part of a passage and hide its true source. Match
   unresolved passages against the remaining candidates with the same signatures until they are
   resolved or no candidates are left; see `holders`.

Exact duplicates are therefore always found. Near duplicates are found with high probability.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    lit,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from lapsewatch.llm import holders
from lapsewatch.llm.columns import WORD_PATTERN, let
from lapsewatch.llm.corpus import wrap_in_struct, select_id_and_text, deduplicate_by_id
from lapsewatch.llm.groups import covered, with_group_aggregates
from lapsewatch.llm.resemblance import PassageSearchConfig
from lapsewatch.llm.stages import store, store_result
from lapsewatch.llm.stretches import WORD_BYTES, find_recurring_segments
from lapsewatch.operators.joins import lookup_join


def find_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Find the maximal spans of each document that duplicate a document with a lower id.

    A passage's first occurrence and repeats within one document are not reported. If several
    sources have the same text, the lowest id is reported. Rows are deduplicated by id (see
    `deduplicate_by_id`). Rows with a null id, null or short texts and other columns are ignored,
    and empty input returns no rows. Texts are searched in full regardless of length, which takes
    about 200 bytes of task memory per word.

    Returns:
        `doc_id`, `source_doc_id`, and the span's `first_word` (zero-based) and `n_words`. Spans
        from different sources may overlap.
    """
    return _find_repeated_spans(
        deduplicate_by_id(docs), config, ["doc_id", "source_doc_id"]
    ).selectExpr(
        "doc_id", "source_doc_id", "first AS first_word", "end - first AS n_words"
    )


def remove_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove the spans found by `find_repeated_passages`, along with their trailing whitespace.

    Documents that lose all their words are dropped. All other text and columns are unchanged.
    """
    docs = deduplicate_by_id(docs)
    sorted_spans = sort_array(collect_list(struct("first", "end"))).alias("cuts")
    spans_by_doc = (
        _find_repeated_spans(docs, config, ["doc_id"])
        .groupBy("doc_id")
        .agg(sorted_spans)
    )
    remaining_text = when(
        col("cuts").isNotNull(), _remove_word_spans(col("row.text"), col("cuts"))
    )
    # The explode stops the filter below from evaluating the span removal a second time.
    joined = lookup_join(wrap_in_struct(docs), spans_by_doc, ["doc_id"]).withColumn(
        "rest", explode(array(remaining_text))
    )
    retained = joined.filter(col("rest").isNull() | col("rest").rlike(WORD_PATTERN))
    cleaned_row = col("row").withField("text", coalesce("rest", "row.text"))
    return retained.select(cleaned_row.alias("row")).select("row.*")


def _find_repeated_spans(
    docs: DataFrame, config: PassageSearchConfig, keys: list[str]
) -> DataFrame:
    """Return the repeated word spans as half-open intervals [`first`, `end`), merged per `keys`."""

    def compute_spans() -> DataFrame:
        recurring = find_recurring_segments(
            select_id_and_text(docs).filter("doc_id IS NOT NULL"), config
        )
        hashed = recurring.withColumn("digest", unhex(sha2("words", 256)))
        with_source = with_group_aggregates(
            hashed, "digest", source_doc_id=F.min("doc_id")
        )
        with_source = store(with_source.drop("digest"))
        end_expr = f"start + octet_length(words) DIV {WORD_BYTES} AS end"
        segment_spans = with_source.selectExpr(
            "doc_id", "source_doc_id", "start AS first", end_expr
        )
        exact_matches = segment_spans.filter(
            f"source_doc_id < doc_id AND end - first >= {config.min_words}"
        )

        segments = with_source.filter("source_doc_id = doc_id").drop("source_doc_id")
        windows = holders.build_segment_windows(segments, config)
        matches = exact_matches.union(
            holders.match_first_sources(segments, windows, config)
        )
        return covered(
            holders.match_remaining_sources(segments, windows, matches, config), keys
        )

    return store_result(docs.sparkSession, compute_spans)


def _remove_word_spans(text: Column, spans: Column) -> Column:
    """Remove the words in `spans` from `text`. The spans must be sorted and must not overlap."""

    def build_keep_mask(span: Column, i: Column) -> Column:
        gap_size = span["first"] - zeroifnull(get(spans, i - 1)["end"])
        runs = (True, gap_size), (False, span["end"] - span["first"])
        return concat(
            *[array_repeat(lit(keep), size.cast("int")) for keep, size in runs]
        )

    words = regexp_extract_all(text, lit(rf"\s*+{WORD_PATTERN}\s*+"), 0)
    remaining_words = let(
        flatten(transform(spans, build_keep_mask)),
        lambda keep_mask: F.filter(
            words, lambda _, i: coalesce(get(keep_mask, i), lit(True))
        ),
    )
    return array_join(remaining_words, "")
