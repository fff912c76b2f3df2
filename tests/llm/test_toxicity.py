"""Tests for the toxicity classifier. The toxic examples are synthetic."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from lapsewatch.llm import queries, toxicity
from lapsewatch.llm.toxicity import FtrlSettings, ToxicityModel
from lapsewatch.operators.reshape import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_words
from tests.support import collect_sorted_tuples


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, toxic int")


def make_comment(doc_id: int) -> str:
    """Generate a comment. Every fourth is toxic, signalled only by the order of two words."""
    rng = random.Random(doc_id)
    filler = rng.choices(generate_words(0, 300), k=21)
    first, last = ("turnip", "you") if doc_id % 4 else ("you", "turnip")
    return " ".join([*filler[:10], first, filler[10], last, *filler[11:]])


@pytest.fixture(scope="module")
def training(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, *[(n, make_comment(n)) for n in range(400)]]
    )
    edge_case_labels = [(0, 0), (1, None), (None, 1), (-9, 0), (-1, 0)]
    return docs_df, labels(
        spark, [*edge_case_labels, *[(n, int(n % 4 == 0)) for n in range(400)]]
    )


@pytest.fixture(scope="module")
def model(training):
    return ToxicityModel.fit(*training)


def test_classifies_held_out_documents(small):
    labels_df = small.spark.read.parquet(f"{small.folder}/labels.parquet")
    scores_df = queries.toxicity_scores(small.spark, small.folder)
    pdf = scores_df.join(labels_df, "doc_id", "left").toArrow().to_pandas()
    assert (
        len(pdf)
        == small.spark.read.parquet(f"{small.folder}/documents.parquet").count()
    )
    assert pdf.held_out.tolist() == [zlib.crc32(b"%d" % n) % 3 == 1 for n in pdf.doc_id]
    assert (pdf.predicted == (pdf.score >= 0.7)).all()
    positive_rates = pdf[pdf.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.6 and positive_rates[0] <= 0.02


def test_sparse_model_detects_skip_gram_at_end_of_long_text(spark, model):
    rows = [(n, make_comment(n)) for n in range(400, 440)]
    rows.append((440, "calm " * 100_000 + "YOU old Turnip!"))
    scores = collect_sorted_tuples(model.score(documents(spark, rows)))
    assert [score >= 0.7 for _, score in scores] == [n % 4 == 0 for n, _ in rows]
    assert len(model.features) < 100


def test_model_is_identical_after_repartition_or_reload(
    spark, training, model, tmp_path
):
    model.save(spark, f"{tmp_path}/model")
    refitted = ToxicityModel.fit(*[df.repartition(3) for df in training])
    for other in (refitted, ToxicityModel.load(spark, f"{tmp_path}/model")):
        assert np.array_equal(other.features, model.features)
        assert np.array_equal(other.weights, model.weights)


def test_single_example_applies_ftrl_proximal_update_to_bias(spark):
    settings = FtrlSettings(
        alpha=2, beta=1, l1=1, l2=0.25, epochs=1, toxic_weight=3, max_examples=1
    )
    docs_df = documents(spark, [(1, ""), (2, "")])
    labels_df = labels(spark, [(1, 1), (2, 1), (3, 0)])
    weight = (1.5 - 1) / ((1 + 1.5) / 2 + 0.25)
    score = ToxicityModel.fit(docs_df, labels_df, settings).score(docs_df).first().score
    assert score == pytest.approx(1 / (1 + math.exp(-weight)))


def reference_features(text: str) -> set[tuple]:
    words = text.split()
    pairs = {(a, b, gap) for gap in (1, 2) for a, b in zip(words, words[gap:])}
    return {(), *zip(words), *pairs}


def reference_ftrl(
    shards: list[list[tuple]], settings: FtrlSettings
) -> dict[tuple, float]:
    """Return each feature's log-odds contribution using a textbook, dict-based FTRL loop."""
    counts = Counter(), Counter()
    for text, toxic in sum(shards, []):
        counts[toxic].update(reference_features(text))
    prior = settings.prior_examples / (counts[0] + counts[1]).total()
    feature_values = {}
    for feature, count in (counts[0] + counts[1]).items():
        non_toxic, toxic = (
            counter[feature] / counter.total() + prior for counter in counts
        )
        value = math.log(toxic / non_toxic) ** 2 * (
            settings.pair_value if len(feature) > 1 else 1
        )
        if count > 1 and value >= 0.01:
            feature_values[feature] = value
    feature_values[()] = 1

    def compute_weight(z: float, n: float) -> float:
        thresholded = math.copysign(max(abs(z) - settings.l1, 0), z)
        return -thresholded / (
            (settings.beta + math.sqrt(n)) / settings.alpha + settings.l2
        )

    global_state = {feature: np.zeros(2) for feature in feature_values}
    for _ in range(settings.epochs):
        snapshot = dict(global_state)
        for examples in shards:
            state = dict(snapshot)
            for text, toxic in examples:
                weights = {
                    f: compute_weight(*state[f])
                    for f in reference_features(text) & set(feature_values)
                }
                prob = 1 / (
                    1
                    + math.exp(-sum(w * feature_values[f] for f, w in weights.items()))
                )
                for f, w in weights.items():
                    g = (
                        (prob - toxic)
                        * (settings.toxic_weight if toxic else 1)
                        * feature_values[f]
                    )
                    sigma = (
                        math.sqrt(state[f][1] + g * g) - math.sqrt(state[f][1])
                    ) / settings.alpha
                    state[f] = state[f] + (g - sigma * w, g * g)
            global_state = {
                f: global_state[f] + state[f] - snapshot[f] for f in feature_values
            }
    return {
        f: compute_weight(*global_state[f]) * feature_values[f] for f in feature_values
    }


def test_scores_match_reference_ftrl(spark):
    rng = random.Random(1)
    settings = FtrlSettings(alpha=0.3, l1=0.5, l2=0.1, shards=3)
    texts = [
        " ".join(rng.choices("abcdefghijkl", k=rng.randint(0, 8))) for _ in range(400)
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    toxic = [int(rng.random() < (0.9 if "a" in text else 0.05)) for text in texts[:300]]
    labels_df = labels(spark, enumerate(toxic))

    examples_df = toxicity._sample_training_examples(
        docs_df, labels_df, settings
    ).selectExpr("*", "spark_partition_id()")
    shards = [
        [row[:2] for row in examples_df.collect() if row[2] == shard]
        for shard in range(3)
    ]
    contributions = reference_ftrl(shards, settings)
    margins = np.array(
        [
            sum(contributions.get(f, 0) for f in reference_features(text))
            for text in texts
        ]
    )
    scores = [
        score
        for _, score in collect_sorted_tuples(
            ToxicityModel.fit(docs_df, labels_df, settings).score(docs_df)
        )
    ]
    assert (
        np.allclose(scores, 1 / (1 + np.exp(-margins)), atol=1e-4)
        and np.ptp(scores) > 0.5
    )


def test_handles_edge_case_rows_and_empty_tables(spark, model):
    scores = model.score(documents(spark, EDGE_CASE_ROWS)).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.7 for row in scores
    )
    assert model.score(documents(spark, [])).isEmpty()
    untrained = ToxicityModel.fit(documents(spark, []), labels(spark, []))
    assert collect_sorted_tuples(
        untrained.score(documents(spark, [(1, "any text")]))
    ) == [(1, 0.5)]
