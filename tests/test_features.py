"""Tests for the feature table's business rules, using small hand-computed examples."""

import json
from datetime import datetime
from hashlib import sha256

import pytest

from lapsewatch.functions import values
from lapsewatch.jobs import features as jobs
from lapsewatch.plans import features, households, invoices, programs
from lapsewatch.plans.attempts import SUCCESS_COMMENT
from lapsewatch.queries.features import attempt_matrix
from lapsewatch.schemas import MissingColumnsError
from lapsewatch.settings import FeatureSettings
from lapsewatch.storage.outputs import Output
from tests.made_up import STOP_WORDS, program, table, write_table
from tests.support import assert_same_table, collect_sorted_tuples


def export(spark, *rows):
    return table(spark, "program_export", list(rows))


def member(holder: str, kinship: str, **overrides) -> dict:
    return {
        "nombre_tomador": holder,
        "parentesco": kinship,
        "sucursal_venta": "Sede",
    } | overrides


def make_attempts_payload(*comments: str) -> str:
    dates = {"FechaEnvio": "2023-01-02", "fechaidealpago": "2023-01-01"}
    return json.dumps(
        [{"Estado": f"Cerrada - {comment}", **dates} for comment in comments]
    )


def test_malformed_earliest_row_also_drops_its_valid_duplicate(spark):
    malformed_row = program(
        2, codigo_programa=1, fecha_solicitud=datetime(2019, 1, 1), unnamed_21="x"
    )
    assert collect_sorted_tuples(
        programs.clean_export(export(spark, program(1), malformed_row, program(3))),
        "fila",
    ) == [(3,)]


def test_extra_comments_are_listed_for_every_invoiced_program(spark, tmp_path):
    mixed_case = "Dirección errada"
    upper_case = "DIRECCIÓN ERRADA"
    rows = [
        program(
            1,
            gestiones_recaudo=make_attempts_payload(
                mixed_case, SUCCESS_COMMENT, mixed_case, upper_case
            ),
        ),
        program(2),
        program(3, gestiones_recaudo=make_attempts_payload("Sin factura"), cuotas="[]"),
    ]
    write_table(tmp_path / "program_export.parquet", "program_export", rows)

    def build_expected_entries(*counts: int) -> list[tuple]:
        digests = [
            sha256(comment.encode()).hexdigest()[:8]
            for comment in (mixed_case, upper_case)
        ]
        names = [f"comentario_direccion_errada_{digest}" for digest in digests]
        return sorted(zip(names, (mixed_case, upper_case), counts))

    actual = collect_sorted_tuples(attempt_matrix(spark, str(tmp_path)))
    assert actual == [
        (1, 1, 0, 0, 0, build_expected_entries(2, 1)),
        (2, 0, 0, 0, 0, build_expected_entries(0, 0)),
    ]


def test_imputation_replaces_both_fees_with_means_including_current_row(spark):
    fees = [("10", 20.0), ("30", 40.0), (None, 90.0)]
    rows = [
        program(n, valor_cuota_1=a, valor_ultima_cuota=b)
        for n, (a, b) in enumerate(fees)
    ]
    non_imputable_row = program(9, valor_cuota_1="sin factura", mascotas_activas=None)
    assert collect_sorted_tuples(
        programs.imputed_fees(export(spark, *rows, non_imputable_row))
    ) == [
        (0, 0, 10.0, 20.0, False),
        (1, 1, 30.0, 40.0, False),
        (2, 2, 20.0, 50.0, True),
    ]


def test_tenure_snapshot_date_includes_corporate_rows(spark):
    export_df = export(
        spark,
        program(1, fecha_rescindido="2019-12-22"),
        program(2, fecha_rescindido="2020-01-01 23:00:00"),
        program(3),
        program(4, fecha_solicitud=None),
        program(5, tipo_programa="Empresarial", fecha_solicitud=datetime(2020, 2, 10)),
    )
    actual = collect_sorted_tuples(
        programs.tenures(export_df), "fila", "dias", "duracion"
    )
    assert actual == [(1, -10, 10.0), (2, 0, 10.0), (3, 40, 40.0), (4, None, 10.0)]


def test_invoices_are_aggregated_across_program_statuses(spark):
    discounted_invoices = '[{"porcentajeDescuento": 10, "valorDescuento": 5}, {"porcentajeDescuento": "?"}]'
    export_df = export(
        spark,
        program(1),
        program(2, cuotas=discounted_invoices),
        program(3, codigo_programa=2, estado_actual="Inactivo", cuotas=None),
        program(4, cuotas="[]"),
    )
    assert collect_sorted_tuples(invoices.features(export_df)) == [
        (1, 1, 1, 0.0, 0, 20.0),
        (2, 2, 2, 10.0, 1, 20.0),
        (3, 2, 2, 10.0, 1, 20.0),
    ]


def test_one_holder_cannot_make_a_kinship_frequent(spark):
    rows = [member("A", "Primo")] * 5 + [member(name, "Hija") for name in "ABC"]
    roster_df = table(
        spark, "member_roster", rows + [member(f"H{n}", "Titular") for n in range(92)]
    )
    counts_df = households.MemberCounts(roster_df, STOP_WORDS).frequent()
    assert collect_sorted_tuples(counts_df, "tomador", "categoria") == [
        (name, "hija") for name in "ABC"
    ]


def test_written_feature_table_counts_every_frequent_category(spark, tmp_path):
    export_df = export(
        spark,
        program(
            1,
            gestiones_recaudo=make_attempts_payload(
                "Portón", "Portón", SUCCESS_COMMENT
            ),
        ),
        program(2),
    )
    roster_df = table(
        spark,
        "member_roster",
        [
            member("Holder 1", "Tía", plan_exequial="Oro", profesion_inscrito="Guía"),
            member("Holder 1", "Hijo", plan_exequial="ORO", edad_inscrito=8.0),
        ],
    )
    written_df = jobs.write_feature_table(
        export_df, roster_df, STOP_WORDS, str(tmp_path)
    )
    column_metadata = Output(spark, str(tmp_path)).read("columns").collect()
    column_by_category = {
        (row.familia, row.categoria): row.columna for row in column_metadata
    }
    expected = ("comentario", "Portón"), ("parentesco", "tia"), ("profesion", "guia")
    extra_columns = [column_by_category.pop(category) for category in expected]
    assert not column_by_category and extra_columns[2].startswith("q_profesion_guia_")
    assert written_df.columns == [
        "fila",
        "estado_actual",
        *features.FIXED_COLUMNS,
        *extra_columns,
    ]
    assert collect_sorted_tuples(
        written_df,
        "fila",
        "nombre_plan",
        "hijo",
        "promedio_edad_inscritos",
        *extra_columns,
    ) == [
        (1, "oro", "1", 8.0, 2, 1, 1),
        (1, "oro", "1", 8.0, 2, 1, 1),
        (2, "noIdentificado", "0", 40.0, 0, 0, 0),
    ]

    strict_settings = FeatureSettings(
        comment_share=0.9, profession_share=0.9, kinship_share=0.9
    )
    rewritten_df = jobs.write_feature_table(
        export_df, roster_df, STOP_WORDS, str(tmp_path), strict_settings
    )
    assert rewritten_df.columns == ["fila", "estado_actual", *features.FIXED_COLUMNS]
    assert (
        collect_sorted_tuples(rewritten_df, "hijo", "gestion_exitosa") == [("0", 0)] * 3
    )


def test_empty_inputs_give_an_empty_table(spark):
    features_df = features.build(
        export(spark), table(spark, "member_roster", []), STOP_WORDS
    ).features
    assert features_df.columns == ["fila", "estado_actual", *features.FIXED_COLUMNS]
    assert features_df.isEmpty()


def test_missing_columns_error_lists_column_names(spark):
    export_df = export(spark)
    roster_df = table(spark, "member_roster", [])
    with pytest.raises(MissingColumnsError, match="export lacks .* edad, cuotas"):
        features.build(export_df.drop("cuotas", "edad"), roster_df, STOP_WORDS)
    with pytest.raises(MissingColumnsError, match="roster lacks .* parentesco"):
        features.build(export_df, roster_df.drop("parentesco"), STOP_WORDS)


def test_wide_attempt_table_includes_every_invoiced_program(spark, tmp_path):
    export_df = export(
        spark,
        program(
            1,
            gestiones_recaudo=make_attempts_payload(
                SUCCESS_COMMENT, SUCCESS_COMMENT, "otros"
            ),
        ),
        program(2),
        program(
            3, cuotas=None, gestiones_recaudo=make_attempts_payload(SUCCESS_COMMENT)
        ),
    )
    output = jobs.write_attempt_features(export_df, str(tmp_path))
    assert collect_sorted_tuples(output.read("long")) == [
        (1, SUCCESS_COMMENT, "gestion_exitosa", 2)
    ]
    assert collect_sorted_tuples(output.read("wide")) == [
        (1, 2, 0, 0, 0),
        (2, 0, 0, 0, 0),
    ]


def test_every_excluded_export_row_is_quarantined_unchanged(dirty, tmp_path):
    export_df, roster_df, stop_words = dirty.raw_inputs()
    features_df = features.build(export_df, roster_df, stop_words).features
    quarantine = jobs.quarantine_excluded_rows(
        export_df, roster_df, stop_words, str(tmp_path)
    )
    excluded_df = quarantine.read("rows")
    assert_same_table(
        excluded_df.drop("motivo"), export_df.join(features_df, "fila", "anti")
    )
    assert collect_sorted_tuples(quarantine.read("counts")) == collect_sorted_tuples(
        excluded_df.groupBy("motivo").count()
    )
    assert quarantine.read("counts").count() == 9


def test_rejected_payloads_are_quarantined_with_raw_text(spark, tmp_path):
    export_df = export(
        spark, program(1, cuotas="sin cuotas", gestiones_recaudo="[]"), program(2)
    )
    rejects_df = jobs.quarantine_payloads(export_df, str(tmp_path)).read("rejects")
    assert collect_sorted_tuples(rejects_df) == [(1, "cuotas", "sin cuotas")]


def test_zero_discount_is_parsed_without_regex(spark, monkeypatch):
    amounts = 0, "0", "00", 10, "0x", None
    invoice_entries = [
        {"porcentajeDescuento": amount, "valorDescuento": amount} for amount in amounts
    ]
    export_df = export(spark, program(1, cuotas=json.dumps(invoice_entries)))

    def collect_discounts() -> list[tuple]:
        lines = collect_sorted_tuples(
            invoices.lines(export_df),
            "posicion",
            "porcentaje_descuento",
            "valor_descuento",
        )
        return [line[1:] for line in lines]

    assert collect_discounts() == [(0, 0)] * 3 + [(10, 10)] + [(None, None)] * 2
    monkeypatch.setattr(values, "_NUMBER_TEXT", "matches nothing")
    assert collect_discounts() == [(0, 0)] * 2 + [(None, None)] * 4
