"""Test quality filtering by line, then by document. The low-quality lines are synthetic."""

import re
from collections import Counter

from lapsewatch.llm import queries
from lapsewatch.llm.columns import WORD_PATTERN
from lapsewatch.llm.quality import evaluate_quality, keep_good_documents, line_fault
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_words, generate_prose
from tests.support import evaluate_column_function, collect_sorted_tuples

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text := text or "")
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    text_stats = len(words), len("".join(words)), sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return doc_id, *text_stats, len(lines) - len(set(lines)), len(repeated), failed


def test_metrics_match_reference_on_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a b c a b c A b c d"),
        (2, "x\n\nx\n\n x\nx\r\nx"),
        (3, "a a a a #|<"),
    ]
    evaluated = evaluate_quality(documents(spark, rows))
    assert Counter(collect_sorted_tuples(evaluated, *METRIC_COLUMNS)) == Counter(
        reference_metrics(*row) for row in rows
    )
    assert evaluated.columns.count("kept") == 1


def test_query_matches_reference_and_labels(tiny, sample_rows):
    evaluated = queries.quality_verdicts(tiny.spark, tiny.folder)
    assert collect_sorted_tuples(evaluated, *METRIC_COLUMNS) == sorted(
        reference_metrics(*row) for row in sample_rows
    )
    labelled = evaluated.join(
        tiny.spark.read.parquet(f"{tiny.folder}/labels.parquet"), "doc_id"
    )
    outcomes = set(
        collect_sorted_tuples(
            labelled.filter("NOT base_failed OR kept"), "quality", "kept"
        )
    )
    assert outcomes == {(0, False), (1, True)}


def test_line_rules_report_expected_rejection_reasons(spark):
    cases = {
        "Home | News | About us": "navigation",
        "Shop » Garden » Chairs": "navigation",
        " [Read more] ": "navigation",
        "Copyright © 2020 Nobody. All rights reserved.": "boilerplate",
        "BUY!! IT!! NOW!!": "punctuation",
        "posted by somebody": "punctuation",
        "We search for a home near the menu bar.": None,
        'They said "stop."': None,
        "Yes!": None,
        "これは文です。": None,
        "a long line that was wrapped before its sentence could come to an": None,
        f"The privacy policy was debated for days, {'and then some more, ' * 10}and passed.": None,
        "": None,
        " \r": None,
    }
    assert (
        dict(zip(cases, evaluate_column_function(spark, line_fault, list(cases))))
        == cases
    )


def test_removes_bad_lines_and_drops_documents_over_removal_threshold(spark):
    body = " ".join(word[:5] for word in generate_words(1, 50)) + "."
    clean_text = f"{generate_prose(2, 60)}\n\n\n{generate_prose(3, 60)}\n"
    rows = [
        (1, clean_text),
        (2, f"Home | News | Shop\n{body}\n{'#' * 50}"),
        (3, f"{body}\n{'#' * 199}"),
        (4, f"{body}\n{'#' * 200}"),
        (5, f"Twice is enough.\n{body}\nTwice is enough."),
        (6, body[6:]),
    ]
    docs = documents(spark, rows)
    filtered = keep_good_documents(docs)
    assert filtered.dtypes == docs.dtypes
    assert collect_sorted_tuples(filtered, "doc_id", "text", "kept") == [
        (1, clean_text, "extra"),
        (2, body, "extra"),
        (3, body, "extra"),
        (5, f"Twice is enough.\n{body}", "extra"),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    filtered = keep_good_documents(documents(spark, EDGE_CASE_ROWS))
    assert collect_sorted_tuples(filtered, "doc_id") == [(None,), (-9,), (-9,), (-6,)]
    assert keep_good_documents(documents(spark, [])).isEmpty()
