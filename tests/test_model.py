"""Tests for data splitting, feature encoding and classifier training, validation and evaluation."""

from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from lapsewatch.model import encoding, metrics, selection
from lapsewatch.model.encoding import FeatureEncoder, OrdinalCodes, Scaling
from lapsewatch.model.splitting import ClassBalanceError, labelled, with_split
from lapsewatch.model.training import ChurnModel, Holdout, train, build_training_matrix
from lapsewatch.operators.reshape import create_small_dataframe
from lapsewatch.queries import model as queries
from lapsewatch.schemas import FEATURES, HOUSEHOLD_COUNT_COLUMNS, MissingColumnsError
from lapsewatch.settings import ModelSettings
from lapsewatch.sources.feature_csv import parse_feature_rows
from lapsewatch.storage.outputs import Output
from tests import made_up
from tests.support import assert_same_table, collect_sorted_tuples


def make_features_with_states(spark, active_count: int, inactive_count: int):
    states = (
        ["Activo"] * active_count
        + ["Inactivo "] * inactive_count
        + ["Suspendido", None]
    )
    rows = [{"fila": row_id, "estado": state} for row_id, state in enumerate(states)]
    return made_up.table(spark, "prepared_features", rows)


def reference_roc_auc(scored_df) -> float:
    pdf = scored_df.toArrow().to_pandas()
    ranks = pdf.probability.rank()[pdf.label == 1]
    positives = pdf.label.sum()
    return (ranks.mean() - (positives + 1) / 2) / (len(pdf) - positives)


@pytest.fixture(scope="module")
def trained(small, full_runs):
    """Return the full-size production model and its train/test split."""
    holdout = Holdout.of(small.read("prepared_features"), ["fila"], ModelSettings())
    return full_runs["features"].model, holdout


@pytest.mark.parametrize(
    ("inactive", "train_rows", "test_rows"), [(6, 8, 4), (5, 7, 3), (20, 28, 12)]
)
def test_split_sizes_are_exact(spark, inactive, train_rows, test_rows):
    split_df = with_split(
        labelled(make_features_with_states(spark, 20, inactive)),
        ["fila"],
        ModelSettings(),
    )
    sizes = Counter(row.split for row in split_df.collect())
    assert sizes == Counter(train=train_rows, test=test_rows, unused=20 - inactive)


def test_split_covers_balanced_set_regardless_of_row_order(small):
    split_df = queries.split_train_test(small.spark, small.folder)
    balanced_df = queries.balance_classes(small.spark, small.folder)
    assert_same_table(
        split_df.selectExpr("fila", "label", "split != 'unused' AS selected"),
        balanced_df,
    )
    sizes = Counter(collect_sorted_tuples(balanced_df, "label", "selected"))
    assert sizes[0, True] == sizes[1, True] and sizes[1, False] == 0

    shuffled_df = small.read("prepared_features").repartition(5, "localidad")
    assert_same_table(
        with_split(labelled(shuffled_df), ["fila"], ModelSettings()).select(
            split_df.columns
        ),
        split_df,
    )


@pytest.mark.parametrize(
    ("active", "inactive", "message"),
    [(3, 4, "undersample"), (0, 4, "undersample"), (5, 0, "both")],
)
def test_training_rejects_invalid_class_balance(spark, active, inactive, message):
    with pytest.raises(ClassBalanceError, match=message):
        train(make_features_with_states(spark, active, inactive), ["fila"])


def test_training_reports_missing_feature_column(spark):
    with pytest.raises(MissingColumnsError, match="duracion"):
        train(make_features_with_states(spark, 5, 5).drop("duracion"), ["fila"])


@pytest.mark.parametrize("inline_limit", [0, 2, 100])
def test_ordinal_codes_use_code_point_order_whether_inlined_or_joined(
    spark, monkeypatch, inline_limit
):
    monkeypatch.setattr(encoding, "MAX_INLINE_VALUES", inline_limit)
    sorted_values = ["", "10", "2", "Otros", 'a"\\', None, "～", "𝒜"]
    df = create_small_dataframe(
        spark,
        [(n, v, "x") for n, v in enumerate([*sorted_values, "new"])],
        "n int, a string, b string",
    )
    codes = OrdinalCodes.fit(df.where(col("n") < len(sorted_values)), ["a", "b"])
    assert collect_sorted_tuples(codes.encode(df)) == [
        *[(n, n, 0) for n in range(len(sorted_values))],
        (8, None, 0),
    ]


def test_scaling_uses_population_stddev_of_training_rows(spark):
    values = [(1.0, 0.1, None), (3.0, 0.1, None), (None, 0.1, None), (4.0, 2.1, 7.0)]
    df = create_small_dataframe(
        spark, values, "varied double, constant double, unknown double"
    )
    scaling = Scaling.fit(df.where("unknown IS NULL"), df.columns)
    expected = [(None, 0, None), (-1, 0, None), (1, 0, None), (2, 2, None)]
    assert collect_sorted_tuples(scaling.scale(df)) == expected


def test_metrics_for_known_confusion_matrix(spark):
    pairs = [(0, 0)] * 5 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 2
    scored_df = create_small_dataframe(spark, pairs, "label int, prediction int")
    assert metrics.scores(scored_df).first() == pytest.approx(
        (5, 1, 2, 2, 0.7, 0.690110, 0.666667)
    )
    assert metrics.rounded_scores(scored_df).first() == (
        10,
        5,
        1,
        2,
        2,
        0.7,
        0.69,
        0.67,
        70,
        30,
        70,
    )

    single_class_df = scored_df.where("label = 0 AND prediction = 0")
    assert metrics.scores(single_class_df).first() == (5, 0, 0, 0, 1.0, 1.0, None)
    assert collect_sorted_tuples(metrics.classification_report(single_class_df))[1] == (
        "Inactivo",
        0,
        0,
        0,
        None,
        None,
    )


def test_threshold_curve_counts_rows_strictly_above_each_threshold(spark):
    rows = [(0.0, 1), (0.1, 0), (0.25, 0), (0.3, 1), (0.5, 0), (0.75, 1), (0.75, 1)]
    scored_df = create_small_dataframe(spark, rows, "probability double, label int")
    assert collect_sorted_tuples(metrics.threshold_curve(scored_df, steps=4)) == [
        (0.0, 6, 3, 0.5, 0.75),
        (0.25, 4, 3, 0.75, 0.75),
        (0.5, 2, 2, 1.0, 0.5),
    ]


def test_model_meets_minimum_holdout_metrics(trained):
    model, holdout = trained
    assert (model.classifier.getNumTrees, model.classifier.getMaxDepth()) == (300, 7)
    scores = metrics.rounded_scores(model.score(holdout.test)).first()
    assert scores.test_rows >= 250
    assert min(scores.recall, scores.f1, scores.auc) >= 0.67


def test_training_is_deterministic_regardless_of_row_order(tiny):
    def train_and_score(df):
        model, holdout = train(df, ["fila"], ModelSettings(trees=5))
        return model.score(holdout.rows).select("fila", "probability")

    features_df = tiny.read("prepared_features")
    assert_same_table(
        train_and_score(features_df.repartition(3, "edad")),
        train_and_score(features_df),
    )


def test_tenure_has_higher_importance_than_any_household_count(spark, trained):
    importances = trained[0].importances(spark).orderBy("puesto").collect()
    names = [row.feature for row in importances]
    assert sorted(names) == sorted(FEATURES)
    assert sum(row.importance for row in importances) == pytest.approx(1)
    assert names.index("duracion") < min(map(names.index, HOUSEHOLD_COUNT_COLUMNS))


def test_loaded_model_scores_new_and_dirty_rows_like_fitted_model(
    small, dirty, trained, tmp_path
):
    model = trained[0]
    output = Output(small.spark, str(tmp_path))
    model.save(output)
    loaded_model = ChurnModel.load(output)

    dirty_df = dirty.read("prepared_features")
    probabilities = collect_sorted_tuples(
        loaded_model.score(dirty_df.drop("estado")), "fila", "probability"
    )
    assert probabilities == collect_sorted_tuples(
        model.score(dirty_df), "fila", "probability"
    )
    assert all(0 <= probability <= 1 for _, probability in probabilities)

    scored_csv_df = loaded_model.score(
        labelled(parse_feature_rows(small.read("feature_files")))
    )
    means = dict(scored_csv_df.groupBy("label").avg("probability").collect())
    assert means[1] - means[0] >= 0.25


def test_cross_validation_groups_folds_by_program_and_meets_minimum_auc(small):
    scored_df = queries.cross_validate_model(small.spark, small.folder)
    rows = scored_df.collect()
    assert len(rows) == labelled(small.read("prepared_features")).count()
    program_folds = {
        (row.codigo_programa, row.fold)
        for row in rows
        if row.codigo_programa is not None
    }
    assert len(program_folds) == len(dict(program_folds))
    assert all(
        0.15 <= size / len(rows) <= 0.25
        for size in Counter(r.fold for r in rows).values()
    )
    assert reference_roc_auc(scored_df) >= 0.75


def test_leak_free_model_ignores_tenure_and_test_labels(small):
    scored_df = queries.leak_free_holdout(small.spark, small.folder)
    test_df = scored_df.where("split = 'test'")
    assert 0.25 <= test_df.count() / scored_df.count() <= 0.35
    assert reference_roc_auc(test_df) >= 0.70
    assert test_df.join(scored_df.where("split = 'train'"), "codigo_programa").isEmpty()

    is_test_row = col("fila").isin(
        [row_id for (row_id,) in collect_sorted_tuples(test_df, "fila")]
    )
    perturbed_df = small.read("prepared_features").withColumns(
        {
            "duracion": lit(0.0),
            "estado": when(is_test_row, "Inactivo").otherwise(col("estado")),
        }
    )
    rescored_df = selection.score_without_leakage(perturbed_df, ["fila"])
    assert collect_sorted_tuples(
        rescored_df, "fila", "probability"
    ) == collect_sorted_tuples(scored_df, "fila", "probability")


def test_grid_search_selects_first_candidate_with_highest_recall(small):
    results = queries.tune_boosted_trees(small.spark, small.folder).collect()
    assert [row[:2] for row in results] == [
        (depth, rate) for depth in (3, 5, 7) for rate in (0.05, 0.1)
    ]
    assert [row for row in results if row.best] == [
        max(results, key=lambda row: row.mean_recall)
    ]
    assert max(row.mean_recall for row in results) >= 0.67


def test_all_classifiers_beat_chance_after_session_uses_observation(small):
    small.spark.range(1).observe(Observation(), F.count("id")).collect()
    results = queries.compare_classifiers(small.spark, small.folder).collect()
    assert [row.model for row in results] == [
        "boosted_trees",
        "logistic",
        "neural_network",
    ]
    assert len({row.test_rows for row in results}) == 1
    assert (
        min(row.recall for row in results) >= 0.60
        and max(row.recall for row in results) >= 0.67
    )


@pytest.mark.parametrize(("size", "partitions"), [(1_000, 2), (600_000, 3)])
def test_training_partition_count_scales_with_row_count(spark, size, partitions):
    df = spark.range(size).selectExpr(
        "id AS fila", "id % 70 AS edad", "int(id % 2) AS label"
    )
    matrix_df = build_training_matrix(df, ["fila"], FeatureEncoder.fit(df, ["edad"]), 2)
    sizes = [
        count for _, count in matrix_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (len(sizes), sum(sizes)) == (partitions, size) and max(sizes) <= 250_000
