"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import concat_ws, lit, spark_partition_id

from lapsewatch.operators import categories
from lapsewatch.operators.memo import map_labels
from lapsewatch.plans import attempts, features, households, invoices, programs
from lapsewatch.queries.catalog import all_queries
from lapsewatch.sources.feature_csv import parse_feature_rows
from lapsewatch.storage.scratch import materialize
from tests.support import collect_sorted_tuples


def get_physical_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .treeString(False, False, 1000, False, False)
    )


@pytest.mark.parametrize(
    ("plan", "payloads", "shuffles"),
    [
        (invoices.lines, 1, 0),
        (invoices.violations, 1, 0),
        (invoices.coverage_gaps, 1, 1),
        (invoices.fee_changes, 1, 1),
        (invoices.monthly_totals, 1, 2),
        (attempts.lines, 1, 0),
        (attempts.failure_streaks, 1, 1),
        (attempts.invoice_outcomes, 2, 1),
        (features.program_digests, 2, 1),
    ],
)
def test_payloads_are_scanned_and_decoded_once(tiny, plan, payloads, shuffles):
    plan_text = get_physical_plan(plan(tiny.read("program_export")))
    assert (plan_text.count("FileScan"), plan_text.count("from_json(")) == (1, payloads)
    assert plan_text.count("Exchange") == shuffles


def test_scan_prunes_unused_columns(tiny):
    plan_text = get_physical_plan(programs.business_lines(tiny.read("program_export")))
    scanned_columns = re.findall(
        r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan_text)[1]
    )
    assert scanned_columns == [
        "fila",
        "codigo_programa",
        "estado_actual",
        "fecha_solicitud",
        "tipo_programa",
    ]


def test_files_records_and_headers_are_each_split_once(tiny):
    assert (
        get_physical_plan(parse_feature_rows(tiny.read("feature_files"))).count(
            "regexp_extract_all("
        )
        == 3
    )


@pytest.mark.parametrize(
    "name",
    [
        "build_feature_table",
        "feature_drift",
        "fuzzy_holder_match",
        "holder_winback",
        "monthly_portfolio",
        "standardize_features",
        "tenure_survival",
    ],
)
def test_plans_avoid_cross_joins_single_partition_sorts_and_python_udfs(
    tiny, monkeypatch, name
):
    dataframe_class = type(tiny.spark.range(1))
    physical_plans = []
    original_write = dataframe_class.write

    def capture_plan_on_write(df):
        physical_plans.append(get_physical_plan(df))
        return original_write.fget(df)

    monkeypatch.setattr(dataframe_class, "write", property(capture_plan_on_write))
    physical_plans.append(
        get_physical_plan(all_queries()[name](tiny.spark, tiny.folder))
    )
    for plan_text in physical_plans:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|MapInArrow", plan_text
        )
        assert not re.search(
            r"(Sort|Window) \[.*\n.*Exchange SinglePartition", plan_text
        )


def test_sum_based_pivot_avoids_sort_and_matches_collect_based_pivot(
    dirty, monkeypatch
):
    export_df, roster_df, stop_words = dirty.raw_inputs()
    members = households.MemberCounts(roster_df, stop_words)
    counts = features.invoiced_comment_counts(export_df)
    frequent = attempts.frequent_comments(counts, 0.01)
    sum_pivots = members.matrix(), attempts.pivot_comment_counts(counts, frequent)
    monkeypatch.setattr(categories, "MAX_SUMMED_COUNTS", 0)
    collect_pivots = members.matrix(), attempts.pivot_comment_counts(counts, frequent)
    for result_df, expected_df in zip(sum_pivots, collect_pivots):
        assert not re.search("ObjectHashAggregate|Sort", get_physical_plan(result_df))
        assert "ObjectHashAggregate" in get_physical_plan(expected_df)
        assert collect_sorted_tuples(
            result_df.drop(households.MEAN_AGE)
        ) == collect_sorted_tuples(expected_df.drop(households.MEAN_AGE))


def marked_by_task(label, stop_words=()):
    """Stub label cleaning by appending the partition ID, to count the tasks that process a label."""
    return concat_ws("@", label, spark_partition_id())


def test_null_label_is_cleaned_once(spark):
    df = spark.range(40, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 'a', NULL) AS label"
    )
    assert len(set(map_labels(df, "label", marked_by_task).collect())) == 2


def test_plans_and_professions_are_cleaned_once_per_distinct_value(
    tiny, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(households, "compact_label", marked_by_task)
    plans = households.holder_plans(tiny.read("member_roster"), frozenset()).collect()
    for raw, cleaned in ("plan_raw", "nombre_plan"), (
        "profesion_raw",
        "profesion_tomador",
    ):
        assert len({(row[raw], row[cleaned]) for row in plans}) == len(
            {row[raw] for row in plans}
        )


def test_localities_are_cleaned_once_per_distinct_value(
    tiny, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(programs, "clean_text", marked_by_task)
    export_df = tiny.read("program_export").withColumn("localidad_venta", lit("Centro"))
    digests_df = materialize(features.program_digests(export_df))
    rows = features.build_program_features(digests_df, frozenset()).features.collect()
    assert len({row.localidad for row in rows}) == 1
