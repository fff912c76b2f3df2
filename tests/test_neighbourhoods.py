"""Test coordinate parsing and neighbourhood features against hand-computed, synthetic examples."""

import pytest

from lapsewatch.plans.neighbourhoods import neighbourhood_features, surveyed_position
from lapsewatch.queries.definitions import build_query_sql
from tests import made_up
from tests.made_up import STOP_WORDS
from tests.support import (
    assert_same_table,
    evaluate_column_function,
    run_sql,
    collect_sorted_tuples,
)


def test_position_requires_two_decimal_coordinates_in_range(spark):
    texts = [
        " +2.5 , -180 ",
        "90.1,0",
        "0,181",
        "1,2,3",
        "1e1,2",
        ".5,2",
        "1,2\n",
        "",
        None,
    ]
    assert evaluate_column_function(spark, surveyed_position, texts) == [
        (2.5, -180.0),
        *[None] * 8,
    ]


def test_features_handle_fallbacks_radius_antimeridian_and_pole(
    spark, as_on_a_cluster, tmp_path
):
    cases = [
        ("0,0", "Alto", "Calle A # 1", {"estado_actual": "Inactivo"}),
        ("0,0.00224", "ALTO", " calle a #2", {"valor_ultima_cuota": 300.0}),
        ("0,-0.00225", "el alto", None, {}),
        ("0,0", None, "Calle A", {"valor_ultima_cuota": 0.0}),
        (None, "Alto", "CALLE A", {}),
        ("91,0", "Alto", "Calle B", {}),
        (None, "", "Calle A", {}),
        ("10,179.9995", None, None, {}),
        ("10,-179.9995", None, None, {}),
        ("89.999,0", None, None, {}),
        ("89.999,180", None, None, {}),
        ("0,0", None, None, {"codigo_programa": 2, "estado_actual": "Inactivo"}),
        ("0,0", None, None, {"codigo_programa": None}),
    ]
    rows = [
        made_up.program(
            n,
            coordenadas=position,
            localidad_venta=locality,
            direccion=street,
            **overrides,
        )
        for n, (position, locality, street, overrides) in enumerate(cases)
    ]
    result_df = neighbourhood_features(
        made_up.table(spark, "program_export", rows), STOP_WORDS
    )
    assert collect_sorted_tuples(result_df.drop("latitud", "longitud")) == [
        (0, "own", 2, 0.0, 300.0),
        (1, "own", 2, 0.5, 120.0),
        (2, "own", 0, None, None),
        (3, "own", 2, 0.5, 210.0),
        (4, "street", 3, pytest.approx(1 / 3), 210.0),
        (5, "locality", 4, 0.25, 180.0),
        (6, "none", 0, None, None),
        *[(n, "own", 1, 0.0, 120.0) for n in range(7, 11)],
    ]

    inputs = {
        "program_export": rows,
        "stop_words": [{"palabra": word} for word in STOP_WORDS],
    }
    for name in (*inputs, "program_notes", "member_roster"):
        made_up.write_table(tmp_path / f"{name}.parquet", name, inputs.get(name, []))
    assert_same_table(
        result_df, run_sql(build_query_sql("program_neighbourhoods"), tmp_path)
    )
