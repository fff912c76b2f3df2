"""Test the Katz backoff model against a recursive reference, and its integer block encoding."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import katz, queries
from lapsewatch.llm.arrays import sizes_to_bounds
from lapsewatch.llm.blocks import block_bounds, decode_blocks, encode_blocks
from lapsewatch.llm.gram_tables import find_last_occurrences
from lapsewatch.llm.katz import KatzModel, good_turing_discounts
from tests.llm.corpora import EDGE_CASE_ROWS, documents, lower_words
from tests.support import assert_same_table, collect_sorted_tuples

START, END = " start", " end"


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(order):
                self.followers[ngram[start:-1]][ngram[-1]] += 1
        counts_of_counts = defaultdict(Counter)
        for context, counts in self.followers.items():
            counts_of_counts[len(context)].update(counts.values())
        self.discounts = {
            n: good_turing_discounts(histogram)
            for n, histogram in counts_of_counts.items()
        }
        self.words = self.followers[()]
        self.tokens = self.words.total()
        self.discounted = cache(self._discounted)

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [*[START] * (self.order - 1), *lower_words(text), END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, context: tuple, word: str) -> float:
        if not context:
            return (self.words[word] + 0.5) / (
                self.tokens + 0.5 * (len(self.words) + 1)
            )
        seen_probs, backoff_weight = self.discounted(context)
        return seen_probs.get(word) or backoff_weight * self.probability(
            context[1:], word
        )

    def _discounted(self, context: tuple) -> tuple[dict[str, float], float]:
        counts = self.followers.get(context, Counter())
        total = counts.total() + all(count > 5 for count in counts.values())
        discounts = dict(enumerate(self.discounts[len(context)], 1))
        seen_probs = {
            word: discounts.get(count, 1) * count / total
            for word, count in counts.items()
        }
        unseen_mass = 1 - math.fsum(
            self.probability(context[1:], word) for word in seen_probs
        )
        return seen_probs, (1 - math.fsum(seen_probs.values())) / unseen_mass

    def scores(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        return (
            len(ngrams),
            sum(ngram[-1] in self.words for ngram in ngrams),
            sum(math.log10(self.probability((), ngram[-1])) for ngram in ngrams),
            sum(
                math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
            ),
        )


def generate_skewed_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    weights = [rank**-1.5 for rank in range(1, 41)]
    words = [f"W{rank}" for rank in range(40)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(0, 60)))
        for _ in range(count)
    ]


TRAINING_TEXTS = [*generate_skewed_texts(1, 150), *["only ever this"] * 9, None]


@pytest.fixture(scope="module")
def trigrams(spark):
    """A trigram model that assigns IDs to few words, fitted on small chunks in several rounds."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(katz, "_NUMBERED_WORDS", 10)
        patch.setattr(katz, "_CHUNK_BYTES", 500)
        patch.setattr(katz, "_TOKENS_PER_PART", 250)
        return KatzModel.fit(documents(spark, list(enumerate(TRAINING_TEXTS))), order=3)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1), max_size=9), max_size=5))
def test_block_encoding_round_trips_uint64_values(rows):
    blocks = encode_blocks(
        np.array(sum(rows, []), np.uint64), sizes_to_bounds([*map(len, rows)])
    )
    assert [decode_blocks(blocks[i : i + 1]).tolist() for i in range(len(rows))] == rows


def test_large_blocks_match_reference_encoding():
    def reference_encode(remaining: list[int]) -> bytes:
        parts = [len(remaining).to_bytes(4, "little")]
        for size, limit in (1, 2**7), (1, 2**7), (1, 2**7), (2, 2**15), (4, 2**28):
            parts += [
                (v % limit + limit * (v >= limit)).to_bytes(size, "little")
                for v in remaining
            ]
            remaining = [v // limit for v in remaining if v >= limit]
        return b"".join(parts)

    rng = random.Random(1)
    values = [rng.getrandbits(rng.randint(1, 64)) for _ in range(30_000)] + [5] * 60_000
    bounds = [0, 0, 1, 12_000, 12_000, 24_001, 50_000, len(values), len(values)]
    blocks = encode_blocks(np.array(values, np.uint64), np.array(bounds))
    assert blocks.to_pylist() == [
        reference_encode(values[start:end]) for start, end in pairwise(bounds)
    ]
    assert decode_blocks(blocks).tolist() == values
    assert block_bounds(blocks).tolist() == bounds


@pytest.mark.parametrize("size", [0, 1, 2, 50_000])
def test_finds_last_occurrence_of_each_value(size):
    rng = random.Random(size)
    values = [
        rng.getrandbits(rng.randint(1, 20)) << rng.choice([0, 44]) for _ in range(size)
    ]
    last_index = {value: index for index, value in enumerate(values)}
    assert find_last_occurrences(np.array(values, np.uint64)).tolist() == [
        last_index[value] for value in values
    ]


def test_discounted_mass_equals_singleton_mass():
    counts_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 45}
    discounts = good_turing_discounts(counts_of_counts)
    assert discounts[0] == pytest.approx((0.6 - 0.27) / (1 - 0.27))
    discounted_mass = sum(
        (1 - d) * count * counts_of_counts[count]
        for count, d in enumerate(discounts, 1)
    )
    assert discounted_mass == pytest.approx(counts_of_counts[1])
    assert good_turing_discounts({2: 7})[:2] == [0.5, 0.75]


def test_scores_match_reference_on_unseen_and_edge_case_rows(spark, trigrams):
    texts = [
        *generate_skewed_texts(2, 20),
        "only ever that",
        "only ever this",
        *[t for _, t in EDGE_CASE_ROWS],
    ]
    reference = ReferenceKatzModel(TRAINING_TEXTS, 3)
    actual = collect_sorted_tuples(
        trigrams.score(documents(spark, [(None, ""), (None, ""), *enumerate(texts)]))
    )
    for row, text in zip(actual, ["", "", *texts], strict=True):
        assert row[1:5] == pytest.approx(reference.scores(text))


@pytest.mark.parametrize("order", [1, 4])
def test_fit_and_score_matches_reference(spark, order):
    unseen_texts = [*generate_skewed_texts(4, 10), "only ever that", None]
    reference = ReferenceKatzModel(TRAINING_TEXTS, order)
    training_df = documents(spark, list(enumerate(TRAINING_TEXTS)))
    unseen_df = documents(spark, list(enumerate(unseen_texts, len(TRAINING_TEXTS))))
    _, scores_df = KatzModel.fit_and_score(training_df, unseen_df, order)
    for row, text in zip(
        collect_sorted_tuples(scores_df), [*TRAINING_TEXTS, *unseen_texts], strict=True
    ):
        assert row[1:5] == pytest.approx(reference.scores(text))


def test_reference_probabilities_sum_to_one_for_each_context():
    reference = ReferenceKatzModel(TRAINING_TEXTS, 3)
    for context in [*reference.followers, ("never", "w0"), ("never", "seen")]:
        total = sum(
            reference.probability(context, word)
            for word in [*reference.words, "unknown"]
        )
        assert total == pytest.approx(1, abs=1e-12)


def test_save_and_load_preserves_scores(spark, trigrams, tmp_path):
    trigrams.save(f"{tmp_path}/model")
    docs_df = documents(spark, list(enumerate(generate_skewed_texts(3, 5))))
    assert_same_table(
        KatzModel.load(spark, f"{tmp_path}/model").score(docs_df),
        trigrams.score(docs_df),
    )


def test_query_fits_on_training_split_and_beats_unigram_baseline_on_holdout(
    tiny, sample_rows
):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in sample_rows
    }
    training_texts = [text for doc_id, text in sample_rows if not held_out[doc_id]]
    reference = ReferenceKatzModel(training_texts, queries.MODEL_ORDER)
    actual = sorted(queries.katz_scores(tiny.spark, tiny.folder).collect())
    for row, (doc_id, text) in zip(actual, sorted(sample_rows), strict=True):
        assert (row.doc_id, row.held_out) == (doc_id, held_out[doc_id])
        assert row.train_tokens == reference.tokens
        scores = row.n_tokens, row.n_known, row.base_score, row.score
        assert scores == pytest.approx(reference.scores(text))
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_handles_empty_input(spark):
    model = KatzModel.fit(documents(spark, []), order=2)
    assert collect_sorted_tuples(model.score(documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert model.score(documents(spark, [])).isEmpty()
