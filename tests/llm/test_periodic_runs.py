"""Test detection of squares (tandem repeats) and runs against brute force over all periods."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import queries
from lapsewatch.llm.columns import WORD_PATTERN
from lapsewatch.llm.periodic_runs import (
    RunThresholds,
    _find_candidate_segments,
    find_runs,
)
from lapsewatch.llm.words import Words
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_words
from tests.llm.plain_runs import reference_runs, reference_summary
from tests.support import collect_sorted_tuples

REPEATED_PATTERNS_STRATEGY = st.lists(
    st.tuples(st.text("abcA", min_size=1, max_size=5), st.integers(1, 6)), max_size=6
)


def fibonacci_word(length: int) -> list[str]:
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return list(word[:length])


@settings(deadline=None, max_examples=500)
@given(
    REPEATED_PATTERNS_STRATEGY, st.integers(1, 5), st.integers(1, 8), st.integers(2, 4)
)
def test_runs_match_reference_and_lie_within_candidate_segments(
    patterns, repeats, min_length, min_periods
):
    words = list("".join(unit * n for unit, n in patterns) * repeats)
    thresholds = RunThresholds(min_length, min_periods)
    expected = reference_runs(words, min_length, min_periods)
    assert thresholds.runs_in(words) == expected
    segments = _find_candidate_segments(
        Words.of(pa.array(["a b a b", " ".join(words), "a"])), thresholds
    )
    assert [
        run
        for start, end in segments[1]
        for run in thresholds.runs_in(words[start:end], start)
    ] == expected


def test_fibonacci_word_runs_match_reference():
    words = fibonacci_word(1_500)
    assert RunThresholds(2, 2).runs_in(words) == reference_runs(words, 2, 2)


def test_finds_nested_and_overlapping_runs(spark):
    nested = "x " + "a a a a a a b " * 4 + "y"
    overlapping = "a b a b a b a b b b b b b"
    actual = collect_sorted_tuples(
        find_runs(documents(spark, [(1, nested), (2, overlapping), (3, "a a A a a a")]))
    )
    inner_runs = [(start, 6, 1) for start in (8, 15, 22)]
    assert actual == [
        (1, 30, [(1, 6, 1), (1, 28, 7), *inner_runs], "x a b y"),
        (2, 13, [(0, 8, 2), (7, 6, 1)], "a b"),
        (3, 6, [], "a a A a a a"),
    ]


def test_query_matches_reference(tiny, sample_rows):
    expected = sorted(
        reference_summary(doc_id, re.findall(WORD_PATTERN, text or ""))
        for doc_id, text in sample_rows
    )
    assert (
        collect_sorted_tuples(queries.periodic_runs(tiny.spark, tiny.folder))
        == expected
    )
    assert any(summary[1] for summary in expected)


def test_summary_handles_edge_cases_ties_and_long_periods(spark):
    tied = "a b " * 6 + "c " * 6
    long_period = " ".join(generate_words(1, 2_000) * 5)
    rows = [
        *EDGE_CASE_ROWS,
        (1, tied),
        (2, long_period),
        (3, "é é\n" * 7 + "é\x1c " * 9),
    ]
    expected = [
        reference_summary(doc_id, re.findall(WORD_PATTERN, text or ""))
        for doc_id, text in rows
    ]
    actual = collect_sorted_tuples(queries.summarize_runs(documents(spark, rows)))
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_handles_empty_input_and_rejects_min_periods_below_two(spark):
    assert find_runs(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="two periods"):
        RunThresholds(min_periods=1)
