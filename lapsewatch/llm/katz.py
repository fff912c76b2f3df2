"""An n-gram language model with Katz backoff (Katz, IEEE Trans. ASSP 1987).

    P(w | h) = d(c) * c / c(h)          if the n-gram hw was seen c > 0 times,
    P(w | h) = alpha(h) * P(w | h')     otherwise, where h' is h without its first word.

`d` is the Good-Turing discount, and `alpha` makes every context's probabilities sum to exactly 1.
The recursion ends at unigrams with add-0.5 smoothing, which reserves mass for one unknown word.

A text is tokenized into its words, with A-Z lowercased, plus an end token. N-grams are stored
unpruned in partitioned tables, and no process holds all of them or all continuations of a frequent
context.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    xxhash64,
)

from lapsewatch.llm.arrays import (
    sizes_to_bounds,
    to_list_column,
    concat_ranges,
    iter_text_chunks,
)
from lapsewatch.llm.blocks import encode_blocks
from lapsewatch.llm.corpus import select_id_and_text
from lapsewatch.llm.gram_tables import (
    BLOCK_SCHEMA,
    NEUTRAL_WEIGHT,
    NgramTable,
    PartitionLayout,
    Trie,
    lookup_ngrams,
    hash_contexts,
    count_ngrams,
    find_last_occurrences,
)
from lapsewatch.llm.stages import staged, store
from lapsewatch.llm.words import Words
from lapsewatch.operators.reshape import create_small_dataframe

# Counts above this threshold are considered reliable and aren't discounted.
MAX_DISCOUNTED_COUNT = 5

_START, _END, _FIRST_WORD = range(3)
# Maximum number of frequent words given compact ids to save space; other words use their hash.
_NUMBERED_WORDS = 1 << 19
# Only words with a relative frequency of at least 1 / this value are ranked, which bounds the sort.
_RANKED_WORDS = 1 << 25
_CHUNK_BYTES = 4 * 1024 * 1024
_TOKENS_PER_PART = 1_000_000
# Cap on the number of hot contexts, i.e. those with more than an eighth of a partition's tokens.
_MAX_HOT_CONTEXTS = 1 << 18
# Fixed-point units for counts and probabilities, so that sums don't depend on summation order.
_COUNT_UNIT = 2.0**-24
_PROBABILITY_UNIT = 2.0**-62
_SUMMARY_SCHEMA = "n int, parts int, waves int, hot binary, statistics string"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)


class NgramStatistics(NamedTuple):
    """Summary statistics of an n-gram count table.

    Attributes:
        total: The sum of all counts.
        distinct: The number of distinct n-grams.
        freed: The discounted mass, indexed by count; the last entry applies to all higher counts.
    """

    total: int
    distinct: int
    freed: list[float]

    def freed_of(self, counts: np.ndarray) -> np.ndarray:
        """Return the mass that discounting subtracts from each count."""
        return np.array(self.freed)[np.minimum(counts, len(self.freed) - 1)]

    def discounted(self, counts: np.ndarray, context_totals: np.ndarray) -> np.ndarray:
        """Return the discounted probabilities of observed n-grams."""
        return (counts - self.freed_of(counts)) / np.maximum(context_totals, 1)

    def smoothed(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities with add-0.5 smoothing."""
        return (counts + 0.5) / (self.total + 0.5 * (self.distinct + 1))


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model.

    Attributes:
        numbered: The hashes of the frequent words that have compact ids.
        tables: One table per order from 1, with n-gram counts, context totals and backoff weights.
        statistics: The count statistics of each table.
    """

    numbered: np.ndarray
    tables: list[NgramTable]
    statistics: list[NgramStatistics]

    @classmethod
    def fit(cls, docs: DataFrame, order: int) -> "KatzModel":
        """Count all n-grams of up to `order` tokens in the documents, and normalize the counts.

        Null text is treated as empty, and duplicate rows are counted each time. If the input is
        empty, every token maps to the unknown word and has probability 1.
        """
        vocabulary = _select_vocabulary(docs)
        with staged(_build_token_blocks(docs, vocabulary, order)) as corpus:
            return cls._of_tokens(corpus, vocabulary, order)

    @classmethod
    def fit_and_score(
        cls, train_docs: DataFrame, held_out_docs: DataFrame, order: int
    ) -> tuple["KatzModel", DataFrame]:
        """Fit on `train_docs` and score both inputs, tokenizing `train_docs` only once."""
        vocabulary = _select_vocabulary(train_docs)
        train = store(_build_token_blocks(train_docs, vocabulary, order))
        model = cls._of_tokens(train, vocabulary, order)
        held_out = store(_build_token_blocks(held_out_docs, vocabulary, order))
        held_out = held_out.withColumns(
            {"asker": -1 - col("asker"), "seen": lit(False)}
        )
        return model, model._score_tokens(
            train.withColumn("seen", lit(True)).union(held_out)
        )

    @classmethod
    def _of_tokens(
        cls, corpus: DataFrame, vocabulary: np.ndarray, order: int
    ) -> "KatzModel":
        parallelism = corpus.sparkSession.sparkContext.defaultParallelism
        num_tokens = corpus.agg(F.sum("tokens")).first()[0] or 0
        num_partitions = max(num_tokens // _TOKENS_PER_PART, parallelism)
        hot_threshold = num_tokens / min(8 * num_partitions, _MAX_HOT_CONTEXTS)
        model = cls(vocabulary, [], [])
        frequent_contexts = np.zeros(0, np.uint64)
        for n in range(1, order + 1):
            hot_keys = np.append(
                frequent_contexts, hash_contexts(np.full((n - 1, 1), _START, np.uint64))
            )
            # Higher orders need more waves, as their n-grams are larger and more often distinct.
            layout = PartitionLayout(
                n,
                num_partitions,
                hot_keys,
                waves=max(min((n - 1) ** 2, num_partitions // parallelism), 1),
            )
            frequent_contexts = model._add_order(
                corpus.select("block"), layout, hot_threshold
            )
        return model

    def _add_order(
        self, corpus: DataFrame, layout: PartitionLayout, hot_threshold: float
    ) -> np.ndarray:
        """Add the next order's table, and return the hashes of its n-grams that are hot contexts."""

        def summarize(ngrams: np.ndarray, counts: np.ndarray) -> dict:
            capped_counts = np.minimum(counts, MAX_DISCOUNTED_COUNT + 2).view(np.int64)
            hot_keys = hash_contexts(ngrams[:, counts > hot_threshold]).view(np.int64)
            return {
                "total": int(counts.sum()),
                "frequency": np.bincount(capped_counts),
                "hot": hot_keys,
            }

        summary_schema = "total bigint, frequency array<bigint>, hot array<bigint>"
        counts_df = count_ngrams(
            corpus, partial(_grams, n=layout.n), layout, summarize, summary_schema
        )
        with staged(counts_df) as ngram_counts:
            statistics = _compute_statistics(ngram_counts)
            if self.tables:
                lower_order = self.tables[-1], self.statistics[-1]
                table = _normalize_counts(
                    ngram_counts, layout, statistics, *lower_order
                )
            else:
                blocks = store(ngram_counts.selectExpr("part", "block", "0 AS wave"))
                table = NgramTable(blocks, layout, np.zeros((2, 1), np.uint64))
            self.tables.append(table)
            self.statistics.append(statistics)
            return (
                ngram_counts.select(explode("hot"))
                .toArrow()[0]
                .to_numpy()
                .view(np.uint64)
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each full text. Null text is treated as empty; duplicate rows and null ids are kept.

        Empty input returns no rows. A task needs about 200 bytes per word of its longest text.

        Returns:
            Per row: `doc_id`; `n_tokens`, of which `n_known` were seen in training; the text's log10
            probability under the unigram model (`unigram_score`) and the full model (`score`); and
            `perplexity`.
        """
        token_blocks = _build_token_blocks(docs, self.numbered, len(self.tables))
        with staged(token_blocks.withColumn("seen", lit(False))) as corpus:
            return self._score_tokens(corpus)

    def _score_tokens(self, corpus: DataFrame) -> DataFrame:
        """Score token blocks. Those `seen` in training never back off, so skip intermediate orders."""
        order = len(self.tables)
        statistics = self.statistics

        def build_lookup_keys(
            row: pa.RecordBatch, ids: np.ndarray, n: int
        ) -> np.ndarray:
            return _grams(
                row, ids[:0] if row["seen"][0].as_py() and 1 < n < order else ids, n
            )

        def score_block(
            row: pa.RecordBatch, ids: np.ndarray, results: list
        ) -> pa.RecordBatch:
            def probability(n: int) -> np.ndarray:
                counts, context_values = results[n - 1]
                if n == 1:
                    return statistics[0].smoothed(counts)
                discounted = statistics[n - 1].discounted(counts, context_values)
                if counts.all():
                    return discounted
                return np.where(
                    counts > 0,
                    discounted,
                    context_values.view(np.float64) * probability(n - 1),
                )

            ends = np.flatnonzero(ids[ids != _START] == _END) + 1
            starts = np.append(0, ends[:-1])
            token_metrics = {
                "n_known": (results[0][0] > 0).astype(np.int64),
                "unigram_score": np.log10(probability(1)),
                "score": np.log10(probability(order)),
            }
            sums = {
                name: np.add.reduceat(values, starts)
                for name, values in token_metrics.items()
            }
            doc_columns = {
                "doc_id": row["doc_ids"].flatten(),
                "n_tokens": ends - starts,
            }
            return pa.record_batch(doc_columns | sums)

        lookups = [
            (table, partial(build_lookup_keys, n=table.layout.n))
            for table in self.tables
        ]
        wave_args = self.tables[-1].layout.waves, xxhash64("asker")
        scores = lookup_ngrams(
            corpus, lookups, score_block, _SCORE_SCHEMA, *wave_args
        ).drop("wave")
        return scores.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        spark = self.tables[0].blocks.sparkSession
        summary = []
        for table, statistics in zip(self.tables, self.statistics):
            layout = table.layout
            blocks = table.blocks.select("part", "block")
            blocks.write.parquet(f"{path}/grams-{layout.n}", compression="zstd")
            hot_data = np.vstack([layout.hot, table.hot_values]).tobytes()
            summary.append(
                (layout.n, layout.parts, layout.waves, hot_data, json.dumps(statistics))
            )
        create_small_dataframe(spark, summary, _SUMMARY_SCHEMA).write.parquet(
            f"{path}/summary"
        )
        vocabulary_df = create_small_dataframe(
            spark, [(self.numbered.tobytes(),)], "numbered binary"
        )
        vocabulary_df.write.parquet(f"{path}/words")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a model written by `save`."""
        (vocabulary_bytes,) = spark.read.parquet(f"{path}/words").first()
        model = cls(np.frombuffer(vocabulary_bytes, np.uint64), [], [])
        for row in sorted(spark.read.parquet(f"{path}/summary").collect()):
            stored = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/grams-{row.n}")
            blocks = stored.withColumn("wave", col("part") % row.waves)
            hot_data = np.frombuffer(row.hot, np.uint64).reshape(3, -1)
            layout = PartitionLayout(row.n, row.parts, hot_data[0], row.waves)
            model.tables.append(NgramTable(blocks, layout, hot_data[1:]))
            model.statistics.append(NgramStatistics(*json.loads(row.statistics)))
        return model


def good_turing_discounts(frequency: dict[int, int]) -> list[float]:
    """Compute Katz discounts for counts 1 to `MAX_DISCOUNTED_COUNT` from the counts of counts.

    Falls back to an absolute discount of 0.5 where `frequency` is too irregular to give a discount
    between 0 and 1, as in a tiny or heavily duplicated corpus.
    """
    singletons = frequency.get(1, 0)
    cutoff_mass = (MAX_DISCOUNTED_COUNT + 1) * frequency.get(
        MAX_DISCOUNTED_COUNT + 1, 0
    )

    def compute_discount(count: int) -> float:
        if frequency.get(count) and singletons > cutoff_mass:
            ratio = (
                (count + 1) * frequency.get(count + 1, 0) / (count * frequency[count])
            )
            estimate = (ratio * singletons - cutoff_mass) / (singletons - cutoff_mass)
            if 0 < estimate < 1:
                return estimate
        return 1 - 0.5 / count

    return [compute_discount(count) for count in range(1, MAX_DISCOUNTED_COUNT + 1)]


def _select_vocabulary(docs: DataFrame) -> np.ndarray:
    """Select the words that get compact ids. This affects table size, but not probabilities."""

    def count_repeated_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            hashes = Words.of(chunk["text"]).hashes()
            counts = np.bincount(find_last_occurrences(hashes))
            repeated = np.flatnonzero(counts > 1)
            yield pa.record_batch(
                {"values": hashes[repeated].view(np.int64), "counts": counts[repeated]}
            )

    word_counts = select_id_and_text(docs).mapInArrow(
        count_repeated_words, "values bigint, counts bigint"
    )
    totals = store(word_counts.groupBy("values").agg(F.sum("counts").alias("counts")))
    candidates = totals.where(
        col("counts") >= totals.agg(F.sum("counts")).scalar() / _RANKED_WORDS
    )
    top_words = (
        candidates.orderBy(desc("counts"), "values").limit(_NUMBERED_WORDS).toArrow()
    )
    return top_words["values"].to_numpy().view(np.uint64)


def _build_token_blocks(
    docs: DataFrame, vocabulary: np.ndarray, order: int
) -> DataFrame:
    """Encode each chunk of documents as one `block` of ids, with start and end tokens per text."""
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary_index = pd.Index(broadcast_vocabulary.value)
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            words = Words.of(chunk["text"])
            hashes = words.hashes()
            bounds = sizes_to_bounds(words.counts + order)
            positions = vocabulary_index.get_indexer(hashes)
            ids = np.full(bounds[-1], _START, np.uint64)
            ids[concat_ranges(bounds[:-1] + order - 1, words.counts)] = np.where(
                positions < 0, hashes >> 1, positions.astype(np.uint64) + _FIRST_WORD
            )
            ids[bounds[1:] - 1] = _END
            yield pa.record_batch(
                {
                    "doc_ids": to_list_column(
                        chunk["doc_id"], np.array([0, len(chunk)])
                    ),
                    "tokens": [len(hashes) + len(chunk)],
                    "block": encode_blocks(ids, bounds[[0, -1]]),
                }
            )

    schema = "doc_ids array<bigint>, tokens bigint, block binary"
    chunks = select_id_and_text(docs).mapInArrow(encode, schema)
    return chunks.withColumn("asker", monotonically_increasing_id())


def _grams(_row: pa.RecordBatch, ids: np.ndarray, n: int) -> np.ndarray:
    """Return the n-gram ending at each token."""
    is_token = ids[n - 1 :] != _START
    return np.stack([ids[offset:][: len(is_token)][is_token] for offset in range(n)])


def _compute_statistics(ngram_counts: DataFrame) -> NgramStatistics:
    histogram = (
        ngram_counts.select(posexplode("frequency")).groupBy("pos").agg(F.sum("col"))
    )
    frequency = dict(histogram.collect())
    freed_mass = [
        round((1 - discount) * count / _COUNT_UNIT) * _COUNT_UNIT
        for count, discount in enumerate(good_turing_discounts(frequency), 1)
    ]
    total = ngram_counts.agg(F.sum("total")).first()[0] or 0
    return NgramStatistics(total, sum(frequency.values()), [0, *freed_mass, 0])


def _normalize_counts(
    ngram_counts: DataFrame,
    layout: PartitionLayout,
    stats: NgramStatistics,
    lower_table: NgramTable,
    lower_stats: NgramStatistics,
) -> NgramTable:
    """Add each context's total and backoff weight, using the lower-order n-gram table."""

    def extract_suffixes(_row: pa.RecordBatch, values: np.ndarray) -> np.ndarray:
        return Trie.unpack(values).grams(skipped=1)

    def normalize_block(
        row: pa.RecordBatch, values: np.ndarray, results: list
    ) -> pa.RecordBatch:
        trie, (counts, totals) = Trie.unpack(values), results[0]
        # The suffix of an observed n-gram was also observed, so its probability needs no backoff.
        lower_probs = (
            lower_stats.discounted(counts, totals)
            if layout.n > 2
            else lower_stats.smoothed(counts)
        )
        scaled = (
            stats.freed_of(trie.counts) / _COUNT_UNIT,
            lower_probs / _PROBABILITY_UNIT,
        )
        terms = [trie.counts, *[np.rint(term).astype(np.uint64) for term in scaled]]
        # Cumulative sums may overflow and wrap around, but their differences are still exact.
        last_idx = trie.sizes.cumsum() - 1
        cumulative_sums = np.stack([term.cumsum().take(last_idx) for term in terms])
        sums = np.diff(cumulative_sums, prepend=np.uint64(0))
        totals, weights = _compute_backoff_weights(sums)

        hot_idx = layout.hot_numbers(hash_contexts(trie.contexts))
        partial_sums = np.vstack(
            [hot_idx[hot_idx >= 0], sums[:, hot_idx >= 0].astype(np.int64)]
        ).T.tolist()
        block = trie._replace(totals=totals, weights=weights).pack()
        columns = [
            row["part"],
            block,
            pa.array([partial_sums], pa.list_(pa.list_(pa.int64()))),
        ]
        return pa.record_batch(columns, ["part", "block", "shares"])

    queries = ngram_counts.selectExpr("bigint(part) AS asker", "part", "block")
    schema = f"{BLOCK_SCHEMA}, shares array<array<bigint>>"
    blocks = lookup_ngrams(
        queries,
        [(lower_table, extract_suffixes)],
        normalize_block,
        schema,
        layout.waves,
        col("asker"),
    )

    partial_sum = col("col")
    by_context = blocks.select(explode("shares")).groupBy(partial_sum[0])
    hot_idx, *sums = map(
        np.array, by_context.agg(*[F.sum(partial_sum[i]) for i in (1, 2, 3)]).toArrow()
    )
    hot_values = np.full((2, len(layout.hot)), NEUTRAL_WEIGHT)
    hot_values[:, hot_idx] = _compute_backoff_weights(np.array(sums, np.uint64))
    return NgramTable(blocks, layout, hot_values)


def _compute_backoff_weights(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's total and backoff weight (freed mass over unseen lower-order mass).

    A context with no discounted counts frees no mass, so it gets one pseudocount for unseen words.
    """
    total, freed_mass, lower_order_mass = sums
    is_undiscounted = freed_mass == 0
    total = total + is_undiscounted
    unseen_mass = (int(1 / _PROBABILITY_UNIT) - lower_order_mass) * _PROBABILITY_UNIT
    weight = (freed_mass * _COUNT_UNIT + is_undiscounted) / total / unseen_mass
    return total, weight.view(np.uint64)
