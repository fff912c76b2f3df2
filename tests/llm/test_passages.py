"""Test compact windows against sliding minima and repeated passages against brute force."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import holders, queries, verification
from lapsewatch.llm.arrays import sizes_to_bounds
from lapsewatch.llm.compact_windows import build_cartesian_windows
from lapsewatch.llm.passages import remove_repeated_passages, find_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    Rows,
    documents,
    generate_words,
    lower_words,
)
from tests.support import collect_sorted_tuples


def reference_exact_repeats(rows: Rows) -> set[tuple[int, int]]:
    """Return (doc_id, position) for each word in a 50-word window seen in an earlier document."""
    first_doc_ids, repeated = {}, set()
    for doc_id, text in sorted(rows):
        words = lower_words(text)
        for start in range(len(words) - 49):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + 50]), doc_id)
                < doc_id
            ):
                repeated.update((doc_id, start + i) for i in range(50))
    return repeated


def get_word_positions(passages: list) -> set[tuple[int, int]]:
    return {
        (doc_id, start + i)
        for doc_id, _, start, length in passages
        for i in range(length)
    }


def shingles(words: list[str]) -> set[tuple]:
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def around(doc_id: int, passage: list[str]) -> tuple[int, str]:
    """Build a document row with 20 document-specific words on each side of the passage."""
    padding = generate_words(10_000 + doc_id, 40)
    return doc_id, " ".join([*padding[:20], *passage, *padding[20:]])


def changed(words: list[str], seed: int, *positions: int) -> list[str]:
    replacements = dict(zip(positions, generate_words(20_000 + seed, len(positions))))
    return [replacements.get(position, word) for position, word in enumerate(words)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=40), min_size=1, max_size=4),
    st.integers(1, 8),
)
def test_compact_windows_cover_each_start_once_and_locate_minimum(sequences, width):
    values = np.array(sum(sequences, []), np.uint64)
    bounds = sizes_to_bounds([*map(len, sequences)])
    starts = []
    for min_index, first, end, low, high, tied in zip(
        *build_cartesian_windows(values, bounds, width)
    ):
        assert first == max(low, min_index - width + 1) and end + width - 1 <= high
        assert values[min_index] == values[low:high].min()
        assert low in bounds or values[low - 1] <= values[min_index]
        assert high in bounds or values[high] < values[min_index]
        for start in range(first, end):
            window = values[start : start + width]
            assert values[min_index] == window.min()
            assert tied or np.flatnonzero(window == window.min()).tolist() == [
                min_index - start
            ]
            starts.append(start)
    assert sorted(starts) == [
        s for a, b in pairwise(bounds) for s in range(a, b - width + 1)
    ]


def test_query_finds_all_exact_repeats_and_only_similar_passages(tiny, sample_rows):
    passages = queries.repeated_passages(tiny.spark, tiny.folder).collect()
    assert get_word_positions(passages) >= reference_exact_repeats(sample_rows) != set()
    words = {doc_id: lower_words(text) for doc_id, text in sample_rows}
    for doc_id, source_id, start, length in passages:
        passage_shingles = shingles(words[doc_id][start : start + length])
        assert source_id < doc_id and length >= 50
        assert len(passage_shingles & shingles(words[source_id])) >= 0.8 * len(
            passage_shingles
        )


def test_passages_have_exact_word_boundaries_and_tolerate_small_edits(spark):
    source = generate_words(1, 160)
    rows = [
        around(1, source),
        around(2, source[7:57]),
        around(3, source[7:56]),
        around(4, [*source[:80], "changed", *source[81:]]),
        around(5, [*source[60:100], "changed", *source[101:140]]),
        around(6, [word if i % 8 else "noise" for i, word in enumerate(source)]),
        around(7, generate_words(2, 60) * 2),
    ]
    passages = collect_sorted_tuples(
        find_repeated_passages(documents(spark, [*EDGE_CASE_ROWS, *rows]))
    )
    assert passages == [(2, 1, 20, 50), (4, 1, 20, 160), (5, 1, 20, 80)]


def test_finds_long_near_duplicate_without_exact_50_word_match(spark):
    source = generate_words(1, 100)
    copies = [source, changed(source, 1, 49, 50), changed(source, 2, *range(45, 55))]
    docs = documents(spark, [around(n, words) for n, words in enumerate(copies)])
    assert collect_sorted_tuples(find_repeated_passages(docs)) == [(1, 0, 20, 100)]


def test_finds_repeat_when_earlier_documents_contain_its_fragments(spark):
    passage = generate_words(1, 55)
    run = ["same"] * 60
    fragments = [around(n, passage[n : n + 5]) for n in range(51)]
    rows = [*fragments, around(98, passage), around(99, passage)]
    docs = documents(spark, [*rows, around(100, run), around(101, run * 9)])
    assert collect_sorted_tuples(find_repeated_passages(docs)) == [
        (99, 98, 20, 55),
        (101, 100, 20, 540),
    ]


def test_finds_near_duplicate_when_many_documents_share_its_phrases(spark):
    passage = generate_words(1, 50)
    phrases = [around(n, passage[n % 3 * 12 :][:26]) for n in range(60)]
    docs = documents(
        spark, [*phrases, around(98, passage), around(99, changed(passage, 1, 25))]
    )
    assert collect_sorted_tuples(find_repeated_passages(docs)) == [(99, 98, 20, 50)]


def test_recall_of_template_variants_at_similarity_threshold(spark):
    rows, expected = [], set()
    for n in range(600):
        template = generate_words(n, 51)
        variant = changed(template, n, 10, 40)
        edits = [["replaced"], ["inserted", variant[25]], []]
        copy = [*variant[:25], *edits[n % 3], *variant[26:]][:50]
        copy_shingles = shingles(copy)
        variant_shingles = shingles(variant[:50])
        assert (
            0.8
            <= len(copy_shingles & variant_shingles)
            / len(copy_shingles | variant_shingles)
            < 0.81
        )
        rows += [
            around(3 * n + i, words)
            for i, words in enumerate([template, variant, copy])
        ]
        expected.add((3 * n + 2, 3 * n + 1, 20, 50))
    actual = set(collect_sorted_tuples(find_repeated_passages(documents(spark, rows))))
    assert actual <= expected and len(actual) >= 0.99 * len(expected)


def test_common_passage_is_kept_only_in_first_document(spark, as_on_a_cluster):
    passage = generate_words(1, 60)
    copy = (300, " ".join(passage).title().replace("É", "é") + "\n")
    docs = documents(
        spark, [*EDGE_CASE_ROWS, *[around(n, passage) for n in range(300)], copy]
    )
    deduplicated = remove_repeated_passages(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [
        *set(EDGE_CASE_ROWS),
        around(0, passage),
        *[around(n, []) for n in range(1, 300)],
    ]
    assert sorted(
        collect_sorted_tuples(deduplicated, "doc_id", "text"), key=str
    ) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def reference_near_repeats(rows: Rows) -> set[tuple[int, int]]:
    """Return (doc_id, position) for each word in a near-duplicate of an earlier passage.

    Checks passages of 50 or more words at every alignment.
    """
    shingles_by_doc = {}
    inverted_index = defaultdict(list)
    repeated = set()
    for doc_id, text in sorted(rows):
        words = lower_words(text)
        doc_shingles = shingles_by_doc[doc_id] = [
            tuple(words[i : i + 5]) for i in range(len(words) - 4)
        ]
        diagonals = defaultdict(list)
        for position, shingle in enumerate(doc_shingles):
            for source_id, source_position in inverted_index[shingle]:
                diagonals[source_id, source_position - position].append(position)
        for (source_id, offset), positions in diagonals.items():
            covered_end = 0
            for i, first in enumerate(positions):
                for j in range(len(positions) - 1, i, -1):
                    if (last := positions[j]) < max(first + 45, covered_end):
                        break
                    if j - i < 0.7 * (last - first):
                        continue
                    passage_shingles = set(doc_shingles[first : last + 1])
                    source_shingles = set(
                        shingles_by_doc[source_id][first + offset : last + offset + 1]
                    )
                    if len(passage_shingles & source_shingles) >= 0.8 * len(
                        passage_shingles | source_shingles
                    ):
                        repeated.update(
                            (doc_id, position) for position in range(first, last + 5)
                        )
                        covered_end = last + 1
        for position, shingle in enumerate(doc_shingles):
            inverted_index[shingle].append((doc_id, position))
    return repeated


def generate_near_duplicates(count: int) -> Rows:
    """Generate copies of one text, each with three random words replaced by "this" or "that"."""
    words = generate_words(1, 110)
    rng = random.Random(1)
    rows = []
    for doc_id in range(count):
        edits = {
            position: rng.choice(["this", "that"])
            for position in rng.sample(range(110), 3)
        }
        rows.append(
            (
                doc_id,
                " ".join(
                    edits.get(position, word) for position, word in enumerate(words)
                ),
            )
        )
    return rows


def test_sample_recall_and_precision_against_brute_force(tiny, sample_rows):
    actual = get_word_positions(
        queries.repeated_passages(tiny.spark, tiny.folder).collect()
    )
    expected = reference_near_repeats(sample_rows)
    inexact_repeats = expected - reference_exact_repeats(sample_rows)
    assert len(actual & inexact_repeats) >= 0.98 * len(inexact_repeats) > 0
    assert len(actual & expected) >= 0.98 * len(actual)


def test_searches_all_tiles_of_near_duplicate_group(spark, monkeypatch):
    for module in holders, verification:
        monkeypatch.setattr(module, "MEETING_WORDS", 400)
    rows = generate_near_duplicates(40)
    assert get_word_positions(
        find_repeated_passages(documents(spark, rows)).collect()
    ) == reference_near_repeats(rows)


def test_candidate_pairs_scale_linearly_for_documents_with_shared_lines(
    spark, monkeypatch
):
    pair_counts = []

    def count_pairs_and_verify(probes, sources, search):
        candidate_pairs = probes.join(
            sources.selectExpr("meeting", "doc_id AS source"), "meeting"
        )
        pair_counts[-1] += candidate_pairs.filter("source < doc_id").count()
        return verification.verified_repeats(probes, sources, search)

    monkeypatch.setattr(holders, "verified_repeats", count_pairs_and_verify)
    lines = [generate_words(n, 12 + 12 * n) for n in range(7)] + [["same"] * 40]
    rng, rows = random.Random(1), []
    for doc_id in range(1_600):
        sampled_lines = enumerate(rng.sample(lines, 4), 10 * doc_id)
        edited = [
            changed(line, seed, rng.randrange(len(line)))
            for seed, line in sampled_lines
        ]
        parts = [
            around(100_000 + 10 * doc_id + n, line)[1] for n, line in enumerate(edited)
        ]
        rows.append((doc_id, " ".join(parts)))
    for num_docs in 800, 1_600:
        pair_counts.append(0)
        find_repeated_passages(documents(spark, rows[:num_docs]))
    assert 0 < pair_counts[1] < 2.2 * pair_counts[0]


def test_handles_very_long_near_duplicate_and_duplicate_ids(spark):
    source = generate_words(1, 60_000)
    other = generate_words(2, 60)
    edit_positions = [*range(30, 30_000, 60), *range(30_000, 60_000, 20)]
    rows = [
        (1, " ".join(source)),
        (2, " ".join(changed(source, 1, *edit_positions))),
        (3, " ".join(["a", *source[:60]])),
        (3, " ".join(["b", *other])),
        (4, " ".join(other)),
    ]
    (*long_match, length), max_text_match = collect_sorted_tuples(
        find_repeated_passages(documents(spark, rows))
    )
    assert long_match == [2, 1, 0] and 30_000 < length < 40_000
    assert max_text_match == (4, 3, 0, 60)
