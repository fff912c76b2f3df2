"""Test phrase counts and collocations against pure-Python reference implementations."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from lapsewatch.llm import queries
from lapsewatch.llm.collocations import (
    CollocationConfig,
    cohesion_score,
    find_top_collocations,
)
from lapsewatch.llm.phrase_counts import _split_into_chunks, build_chunk_dictionary
from lapsewatch.operators.reshape import create_small_dataframe
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    generate_words,
    lower_words,
)
from tests.support import collect_sorted_tuples


def make_corpus(spark, rows: list[tuple]):
    extra_cols = [
        lit("extra").alias(name) for name in (*CLASHING_COLUMNS, "phrase", "owns", "n")
    ]
    return create_small_dataframe(spark, rows, "lang string, text string").select(
        "*", *extra_cols
    )


def reference_ngram_counts(texts: list[str | None], max_words: int) -> Counter:
    counts = Counter()
    for text in texts:
        for words in map(lower_words, re.split(r"[.,;:!?\x0A-\x0D]", text or "")):
            for size in range(1, max_words + 1):
                counts.update(
                    tuple(words[i : i + size]) for i in range(len(words) - size + 1)
                )
    return counts


def reference_collocations(rows: list[tuple], config: CollocationConfig) -> list[tuple]:
    texts_by_lang, result = defaultdict(list), []
    for lang, text in rows:
        texts_by_lang["und" if lang is None else lang].append(text)
    for lang in texts_by_lang:
        counts = reference_ngram_counts(texts_by_lang[lang], config.max_words)
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase in counts
            if len(phrase) > 1 and counts[phrase] >= config.min_count
        }
        subsumed = {
            longer[i:j]
            for longer in candidates
            for i in range(len(longer))
            for j in range(i + 2, len(longer) + (i > 0))
            if 100 * counts[longer] >= config.absorbing_percent * counts[longer[i:j]]
        }
        scored = []
        for phrase in candidates - subsumed:
            freq, split_counts = counts[phrase], [
                (counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
            ]
            score, k = min(
                (10**6 * freq * freq // (pair[0] * pair[1]), k)
                for k, pair in enumerate(split_counts)
            )
            scored.append(
                (" ".join(phrase), freq, *split_counts[k], total_words, score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [
            (lang, rank, *row)
            for rank, row in enumerate(scored[: config.per_language], 1)
        ]
    return sorted(result)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.text("aAbé    \t.\n", max_size=60), min_size=1, max_size=4),
    st.integers(1, 3),
    st.integers(1, 4),
)
def test_chunking_counts_each_ngram_exactly_once(texts, window, trigger_every):
    _, chunks, owned_counts = _split_into_chunks(
        pa.array(texts, pa.string()), window, trigger_every
    )
    counts = Counter(
        tuple(words[start:end])
        for words, num_owned in zip(map(str.split, chunks.to_pylist()), owned_counts)
        for start in range(num_owned)
        for end in range(start + 1, min(start + window + 1, len(words)) + 1)
    )
    assert counts == reference_ngram_counts(texts, window + 1)


def test_chunk_dictionary_deduplicates_repeated_text_at_any_offset(spark):
    passage = generate_words(1, 2_000)
    rows = [
        ("en", " ".join([*generate_words(2 + n, n % 5), *passage])) for n in range(50)
    ]
    stored_words, total_words = (
        build_chunk_dictionary(make_corpus(spark, rows), 2)
        .selectExpr("sum(owns)", "sum(owns * frequency)")
        .first()
    )
    assert total_words == 100_100 and stored_words < 4_000


def test_query_matches_reference(tiny):
    sample = pq.read_table(f"{tiny.folder}/documents.parquet").to_pylist()
    expected = reference_collocations(
        [(row["lang"], row["text"]) for row in sample], CollocationConfig()
    )
    assert (
        collect_sorted_tuples(queries.phrase_collocations(tiny.spark, tiny.folder))
        == expected
        != []
    )


@pytest.mark.parametrize("rule", [CollocationConfig(), CollocationConfig(4, 2, 70, 25)])
def test_handles_edge_cases_ties_and_skewed_phrase(spark, as_on_a_cluster, rule):
    rng = random.Random(1)
    vocabulary = [
        "hot pair",
        "Hot",
        "É",
        "é",
        "z",
        "🙂",
        "～",
        "a b",
        "x,",
        "y.",
        "\n",
        "\t",
    ]
    rows = [(None, text) for _, text in EDGE_CASE_ROWS] + [("und", "same same")]
    rows += [("tie", "é z! z é; 🙂 a: ～ b? one two three\x0bone two")] * 10
    for lang in ["en"] * 200 + ["", "EN"] * 20:
        words = rng.choices(vocabulary, [9, *[1] * 11], k=rng.randint(0, 40))
        rows.append((lang, " ".join(words)))
    assert collect_sorted_tuples(
        find_top_collocations(make_corpus(spark, rows), rule)
    ) == reference_collocations(rows, rule)


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (10**15, 10**15 + 1, 10**15),
        (3 * 10**12, 9 * 10**12, 10**13),
        (10, 10**15, 10**15),
    ]
    df = create_small_dataframe(spark, counts, "a bigint, l bigint, r bigint")
    actual = [
        score for (score,) in df.select(cohesion_score(*map(col, "alr"))).collect()
    ]
    assert actual == [999_999, 100_000, 0]


def test_empty_input_returns_no_collocations(spark):
    assert find_top_collocations(make_corpus(spark, [])).isEmpty()
