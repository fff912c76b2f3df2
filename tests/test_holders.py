"""Tests comparing fuzzy name matching and sketches with brute force. All names are synthetic."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from lapsewatch.plans import sketches
from lapsewatch.queries import cleaning, holders
from lapsewatch.queries.definitions import build_query_sql
from tests.made_up import STOP_WORDS
from tests.support import capped_edit_distance, run_sql, collect_sorted_tuples


def test_fuzzy_match_finds_all_names_within_one_edit(tables):
    def get_normalized_names(table: str, column: str) -> dict[str, str]:
        accent_map = str.maketrans("áéíóú", "aeiou")
        names = {
            name
            for (name,) in collect_sorted_tuples(tables.read(table), column)
            if name is not None
        }
        return {
            name: re.sub(" +", " ", name.lower().translate(accent_map)).strip(" ")
            for name in names
        }

    export_names = get_normalized_names("program_export", "tomador")
    roster_names = get_normalized_names("member_roster", "nombre_tomador")
    pairs = [
        (
            name,
            candidate,
            capped_edit_distance(export_names[name], roster_names[candidate]),
        )
        for name in export_names.keys() - roster_names.keys()
        for candidate in roster_names
        if export_names[name] and roster_names[candidate]
    ]
    expected = sorted(pair for pair in pairs if pair[2] <= 1)
    assert {pair[2] for pair in expected} == {0, 1}
    assert (
        collect_sorted_tuples(holders.fuzzy_holder_match(tables.spark, tables.folder))
        == expected
    )


def test_fee_quantiles_are_within_their_rank_error(tables):
    fees = defaultdict(list)
    columns = ["inscritos_activos", "mascotas_activas", "valor_ultima_cuota"]
    for member_count, pet_count, fee in (
        tables.read("program_export").select(*columns).collect()
    ):
        if fee is not None and not math.isnan(fee):
            fees[member_count, pet_count].append(fee)

    actual = cleaning.approx_fee_quantiles(tables.spark, tables.folder).collect()
    assert len(actual) == 5 * len(fees)
    for member_count, pet_count, percentile, row_count, value in actual:
        group = sorted(fees[member_count, pet_count])
        assert row_count == len(group) and value in group
        tolerance = 0.005 * row_count + 1
        min_rank = bisect_left(group, value) + 1
        max_rank = bisect_right(group, value)
        assert (
            min_rank - tolerance <= row_count * percentile / 100 <= max_rank + tolerance
        )


def test_approx_holder_counts_are_exact_for_small_categories(tables):
    cleaned_by_raw = {
        row["raw"]: row["limpio"]
        for row in run_sql(build_query_sql("cleaned_texts"), tables.folder).to_pylist()
    }
    holders_by_category = defaultdict(list)
    for row in tables.read("member_roster").collect():
        for column in ("profesion_inscrito", "parentesco"):
            category = "nan" if row[column] is None else cleaned_by_raw[row[column]]
            holders_by_category[column, category].append(row.nombre_tomador)
    expected = [
        (*key, len(group), len(set(group) - {None}))
        for key, group in sorted(holders_by_category.items())
    ]
    assert (
        collect_sorted_tuples(
            holders.approx_category_holders(tables.spark, tables.folder)
        )
        == expected
    )


def test_large_category_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    roster_df = spark.range(150_000).selectExpr(
        "string(id) AS nombre_tomador",
        "'Docente' AS profesion_inscrito",
        "'Hija' AS parentesco",
    )
    estimates = collect_sorted_tuples(
        sketches.approx_holders_per_category(roster_df, STOP_WORDS), "tomadores"
    )
    assert estimates[0][0] == pytest.approx(150_000, rel=0.05)
    duplicated_df = roster_df.union(roster_df).coalesce(3)
    assert (
        collect_sorted_tuples(
            sketches.approx_holders_per_category(duplicated_df, STOP_WORDS), "tomadores"
        )
        == estimates
    )


def test_heavy_hitters_are_holders_with_at_least_one_percent_of_rows(tables):
    holder_counts = Counter(
        name
        for (name,) in collect_sorted_tuples(
            tables.read("member_roster"), "nombre_tomador"
        )
    )
    del holder_counts[None]
    expected = sorted(
        item for item in holder_counts.items() if 100 * item[1] >= holder_counts.total()
    )
    assert (
        collect_sorted_tuples(holders.approx_heavy_holders(tables.spark, tables.folder))
        == expected
    )


@pytest.mark.parametrize("is_company", ["id < 500", "id >= 49500", "id % 100 = 7"])
def test_heavy_hitter_at_threshold_is_found_regardless_of_row_order(spark, is_company):
    roster_df = spark.range(50_000).selectExpr(
        f"if({is_company}, 'Company', string(id)) nombre_tomador"
    )
    assert collect_sorted_tuples(sketches.heavy_hitter_holders(roster_df)) == [
        ("Company", 500)
    ]
