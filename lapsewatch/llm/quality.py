"""Quality filtering: remove low-quality lines, then drop documents that lose too much text.

All logic is in per-row column expressions, so the filter runs in the scan stage without a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    exists,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from lapsewatch.llm.columns import (
    WORD_PATTERN,
    indices,
    let,
    text_or_empty,
    with_struct_fields,
)

LINE_REJECT_REASONS = ("navigation", "boilerplate", "punctuation")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NOISE_PATTERN = r"[#*$%&|<>{}~^=!]"
_SENTENCE_END_PATTERN = r"[.!?:;…。！？؟।][\p{Pe}\p{Pf}\"']*+(?:\s|$)"
_MENU_SEPARATOR_PATTERN = r"\||\s[>»›•·/]\s"
# Link and button labels that count as navigation when they make up a whole line.
_MENU_ITEMS = (
    "home",
    "menu",
    "search",
    "log in",
    "login",
    "log out",
    "sign in",
    "sign up",
    "register",
    "next",
    "next page",
    "previous",
    "previous page",
    "back to top",
    "read more",
    "share",
    "share this",
    "print",
    "skip to content",
    "skip to main content",
    "contact us",
    "about us",
)
# Phrases found in legal notices, banners and placeholder text.
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright ©",
    "copyright (c)",
    "licensed under",
    "public license",
    "spdx-license-identifier",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "our newsletter",
    "powered by",
    "lorem ipsum",
    "todos los derechos reservados",
    "política de privacidad",
    "tous droits réservés",
    "mentions légales",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    Attributes:
        min_words: Reject documents with fewer words.
        max_repeat_percent: Reject documents with a higher percentage of words in repeated trigrams.
        max_lost_percent: Reject documents with a higher percentage of characters in removed lines.
        max_noise_percent: Remove lines with a higher percentage of symbols and exclamation marks.
        max_fragment_words: Remove lines of up to this many words that have no sentence terminator.
        max_menu_words: Remove lines that list three or more items averaging up to this many words.
        max_notice_chars: Remove lines of up to this length that contain a boilerplate phrase.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 40
    max_noise_percent: int = 15
    max_fragment_words: int = 8
    max_menu_words: int = 4
    max_notice_chars: int = 200


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a pass/fail flag to each row, replacing columns of the same name.

    A null text is treated as empty and therefore rejected. Rows are evaluated independently, and
    empty input returns no rows. Texts are evaluated in full regardless of length, using memory
    proportional to their word count.

    Returns:
        Metrics for the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`
        (non-blank lines that duplicate an earlier line), `n_repeat_words` and `base_failed`
        (whether it is too short or too repetitive). Cleaning results: `n_<reason>_lines` per reject
        reason, `clean_text` (rejected and duplicate lines removed, blank lines preserved) and
        `lost_share`. The `kept` flag is true if the document passes the filter.
    """
    return with_struct_fields(docs, _evaluate_text(text_or_empty(), rules))


def keep_good_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with cleaned `text` and all other columns."""
    evaluated = evaluate_quality(docs.select("text", struct("*").alias("row")), rules)
    cleaned_row = col("row").withField("text", col("clean_text"))
    return evaluated.filter("kept").select(cleaned_row.alias("row")).select("row.*")


def line_fault(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first of `LINE_REJECT_REASONS` that applies, or null for a valid or blank line."""
    n_chars = length(line)
    n_words = _matches(line, WORD_PATTERN)

    def is_menu(n_separators: Column) -> Column:
        return (n_separators >= 2) & (
            n_words - n_separators <= rules.max_menu_words * (n_separators + 1)
        )

    is_menu_item = line.rlike(rf"(?i)^\W*+(?:{'|'.join(_MENU_ITEMS)})\W*+$")
    is_boilerplate = (n_chars <= rules.max_notice_chars) & let(
        lower(line),
        lambda lowercased: exists(lit(list(_BOILERPLATE_PHRASES)), lowercased.contains),
    )
    is_noisy = let(
        _matches(line, _NOISE_PATTERN),
        lambda n_noise: (n_noise > 1)
        & (100 * n_noise > rules.max_noise_percent * n_chars.cast("bigint")),
    )
    is_fragment = ~line.rlike(_SENTENCE_END_PATTERN) & n_words.between(
        1, rules.max_fragment_words
    )
    return (
        when(
            is_menu_item | let(_matches(line, _MENU_SEPARATOR_PATTERN), is_menu),
            "navigation",
        )
        .when(is_boilerplate, "boilerplate")
        .when(is_noisy | is_fragment, "punctuation")
    )


def _evaluate_text(text: Column, rules: QualityRules) -> Column:
    def build_result(metrics: Column) -> Column:
        word_metrics = metrics["words"]
        line_metrics = metrics["lines"]
        base_failed = (word_metrics["count"] < rules.min_words) | (
            100 * word_metrics["repeated"]
            > rules.max_repeat_percent * word_metrics["count"]
        )
        n_chars = metrics["size"].cast("bigint")
        removed_chars = n_chars - length(line_metrics["text"])
        return struct(
            word_metrics["count"].alias("n_words"),
            word_metrics["chars"].alias("word_chars"),
            _matches(text, _SYMBOL_PATTERN).alias("n_symbols"),
            line_metrics["repeated"].alias("n_dup_lines"),
            word_metrics["repeated"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (
                ~base_failed & (100 * removed_chars <= rules.max_lost_percent * n_chars)
            ).alias("kept"),
            *[
                line_metrics[reason].alias(f"n_{reason}_lines")
                for reason in LINE_REJECT_REASONS
            ],
            (removed_chars / greatest(n_chars, lit(1))).alias("lost_share"),
            line_metrics["text"].alias("clean_text"),
        )

    metrics = struct(
        let(
            regexp_extract_all(text, lit(WORD_PATTERN), 0), _compute_word_metrics
        ).alias("words"),
        let(split(text, "\n"), lambda lines: _clean_lines(lines, rules)).alias("lines"),
        length(text).alias("size"),
    )
    return let(metrics, build_result)


def _clean_lines(lines: Column, rules: QualityRules) -> Column:
    # Append the index to blank lines so that they aren't dropped as duplicates.
    dedup_keys = transform(
        lines,
        lambda line, i: when(line.rlike(WORD_PATTERN), line).otherwise(
            concat_ws("\n", line, i)
        ),
    )
    distinct_lines = transform(
        array_distinct(dedup_keys), lambda key: substring_index(key, "\n", 1)
    )

    def classify_line(line: Column) -> Column:
        return struct(line.alias("line"), line_fault(line, rules).alias("fault"))

    def summarize(classified: Column) -> Column:
        def filter_by_reason(reason: str | None) -> Column:
            return F.filter(classified, lambda line: line["fault"].eqNullSafe(reason))

        return struct(
            array_join(filter_by_reason(None)["line"], "\n").alias("text"),
            (_size(lines) - _size(classified)).alias("repeated"),
            *[
                _size(filter_by_reason(reason)).alias(reason)
                for reason in LINE_REJECT_REASONS
            ],
        )

    return let(transform(distinct_lines, classify_line), summarize)


def _compute_word_metrics(words: Column) -> Column:
    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    # Pack hash and position into one sortable integer, so only the few trigrams with matching
    # hashes need to be compared as text.
    packed_trigrams = transform(
        indices(size(words) - 2),
        lambda start: shiftleft(F.hash(*get_trigram(start)).cast("bigint"), 32) + start,
    )
    candidates = _find_duplicates_by_key(
        packed_trigrams, lambda value: shiftright(value, 32)
    )
    duplicates = _find_duplicates_by_key(
        transform(candidates, unpack_trigram), lambda value: value["words"]
    )
    word_positions = transform(
        duplicates["start"], lambda start: array(start, start + 1, start + 2)
    )
    return struct(
        _size(words).alias("count"),
        length(array_join(words, "")).cast("bigint").alias("chars"),
        _size(array_distinct(flatten(word_positions))).alias("repeated"),
    )


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all values whose key occurs more than once. Values must sort by their key first."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def matches_neighbor(value: Column, i: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, matches_neighbor)

    return let(sort_array(values), filter_duplicates)


def _matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("bigint")


def _size(values: Column) -> Column:
    return size(values).cast("bigint")
