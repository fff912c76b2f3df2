"""Test report edge cases on small synthetic inputs against hand-computed results."""

import json
import math
from datetime import date, datetime, timedelta

import pytest

from lapsewatch.plans import (
    attempts,
    deliveries,
    features,
    holders,
    invoices,
    notes,
    point_in_time,
    portfolio,
    programs,
    quality,
)
from lapsewatch.plans.attempts import NOT_EXECUTED_COMMENT, SUCCESS_COMMENT
from tests.made_up import STOP_WORDS, program, table
from tests.support import collect_sorted_tuples


def export(spark, *rows):
    return table(spark, "program_export", list(rows))


def invoice(
    period: str | None, fee: float | None = 100, discount: float = 0, **overrides
) -> dict:
    return {
        "periodoCuota": period,
        "valorCuotaSinDescuento": fee,
        "valorCuotaConDescuento": fee and fee - discount,
        "porcentajeDescuento": fee and 100 * discount / fee,
        "valorDescuento": discount,
    } | overrides


def attempt(comment: str | None, due_date: str, lag: int = 0) -> dict:
    sent_date = date.fromisoformat(due_date) + timedelta(lag)
    status = "Cerrada" if comment is None else f"Cerrada - {comment}"
    return {
        "Estado": status,
        "fechaidealpago": due_date,
        "FechaEnvio": sent_date.isoformat(),
    }


def billed(fila: int, issued: list = (), attempted: list = (), **overrides) -> dict:
    payloads = {
        "cuotas": json.dumps(issued),
        "gestiones_recaudo": json.dumps(attempted),
    }
    return program(fila, **payloads, **overrides)


def cancelled(
    fila: int, cancelled_at: str | None, reason: str = " - Costo", **overrides
) -> dict:
    return program(
        fila,
        estado_actual=f"Inactivo{reason}",
        fecha_rescindido=cancelled_at,
        **overrides,
    )


def test_adjacent_nested_or_reversed_periods_create_no_coverage_gap(spark):
    periods = ["2/3/2023-31/3/2023", "1/1/2023-31/1/2023", "5/1/2023-6/1/2023"]
    periods += ["1/2/2023-28/2/2023", "9/9/2023-1/9/2023"]
    export_df = export(
        spark,
        billed(1, [*map(invoice, periods)]),
        billed(2, [invoice("1/3/2023-1/3/2023")], codigo_programa=1),
    )
    assert collect_sorted_tuples(invoices.coverage_gaps(export_df)) == [
        (1, date(2023, 3, 1), date(2023, 3, 1), 1)
    ]


def test_flags_fee_changes_0_to_90_days_before_cancellation(spark):
    fees = {
        "1/12/2022": 10,
        "31/12/2022": 20,
        "1/1/2023": 15,
        "1/2/2023": 15,
        "1/3/2023": None,
    }
    fees |= {"1/4/2023": 16, "2/4/2023": 17}
    issued = [invoice(f"{day}-{day}", fee) for day, fee in fees.items()]
    export_df = export(spark, billed(1, issued, fecha_rescindido="2023-04-01 08:00:00"))
    assert collect_sorted_tuples(invoices.fee_changes(export_df)) == [
        (1, 2, date(2022, 12, 31), 10, 10, False),
        (1, 3, date(2023, 1, 1), 20, -5, True),
        (1, 6, date(2023, 4, 1), 15, 1, True),
        (1, 7, date(2023, 4, 2), 16, 1, False),
    ]


def test_invoice_validation_allows_amount_tolerance_of_one(spark):
    january, second_installment = "1/1/2023-31/1/2023", {
        "cuota": "Contrato# 7-Cuota# 2"
    }
    issued = [
        invoice(
            january,
            discount=10,
            valorCuotaConDescuento=91,
            porcentajeDescuento=11,
            **second_installment,
        ),
        invoice(january, discount=10, valorCuotaConDescuento=91.5),
        invoice(
            january, discount=10, porcentajeDescuento=12, valorCuotaConDescuento=None
        ),
        invoice("2/1/2023-1/1/2023", **second_installment),
    ]
    assert collect_sorted_tuples(
        invoices.violations(export(spark, billed(1, issued))), "posicion", "regla"
    ) == [
        (2, "net_mismatch"),
        (3, "missing_amount"),
        (3, "percent_mismatch"),
        (4, "bad_period"),
        (4, "repeated_installment"),
    ]


def test_attempt_matches_all_invoices_covering_its_due_date(spark):
    periods = ["1/1/2023-31/1/2023", "31/1/2023-28/2/2023", "1/3/2023-31/3/2023", None]
    attempted = [
        attempt(SUCCESS_COMMENT, "2023-01-01", lag=5),
        attempt(SUCCESS_COMMENT, "2023-01-10", lag=-8),
        attempt(None, "2023-01-31"),
        attempt(SUCCESS_COMMENT, "2023-04-01"),
    ]
    export_df = export(spark, billed(1, [*map(invoice, periods)], attempted))
    assert collect_sorted_tuples(attempts.invoice_outcomes(export_df)) == [
        (1, 1, 100, 3, date(2023, 1, 2), "collected"),
        (1, 2, 100, 1, None, "failed"),
        (1, 3, 100, 0, None, "not_attempted"),
        (1, 4, 100, 0, None, "not_attempted"),
    ]


def test_monthly_totals_assign_full_invoice_to_start_month(spark):
    multi_month_invoice = invoice("31/1/2023-28/2/2023", discount=10)
    export_df = export(
        spark,
        billed(1, [multi_month_invoice, multi_month_invoice, invoice(None, None)]),
        billed(2, [invoice("1/1/2023-31/1/2023", -50)]),
    )
    assert collect_sorted_tuples(invoices.monthly_totals(export_df)) == [
        (None, "Familiar", 1, 1, 0, None, None, 0),
        (date(2023, 1, 1), "Familiar", 3, 2, 2, 150, 130, 20),
    ]


def test_lag_quantiles_use_nearest_rank(spark):
    attempted = [
        attempt("Tarde", "2023-01-10", lag) for lag in (-1, 0, 1, 2, 3, 4, 5, 6, 7, 93)
    ]
    export_df = export(
        spark, billed(1, attempted=[*attempted, attempt(None, "2023-01-10", 2)])
    )
    assert collect_sorted_tuples(attempts.lag_distribution(export_df)) == [
        (None, 1, 0, 2, 2, 2, 2, 2),
        ("Tarde", 10, 1, 12, -1, 3, 7, 93),
    ]


def test_collection_success_groups_by_cleaned_locality_and_due_month(spark):
    attempted = [
        attempt(SUCCESS_COMMENT, "2023-01-31", lag=1),
        attempt(NOT_EXECUTED_COMMENT, "2023-01-01"),
    ]
    export_df = export(
        spark,
        billed(1, attempted=attempted, localidad_venta="La Unión"),
        billed(2, attempted=[attempt(None, "2023-01-05")] * 2, localidad_venta="UNION"),
        billed(3, attempted=[attempt(SUCCESS_COMMENT, "2023-02-01")]),
    )
    assert collect_sorted_tuples(
        attempts.success_by_locality(export_df, STOP_WORDS)
    ) == [
        ("nan", date(2023, 2, 1), 1, 1, 1, 0, 1.0),
        ("union", date(2023, 1, 1), 4, 2, 1, 1, 0.25),
    ]


def test_failure_streaks_order_attempts_by_due_date_then_position(spark):
    outcomes = [
        (None, 9),
        ("No", 1),
        ("No", 2),
        (None, 3),
        (SUCCESS_COMMENT, 3),
        ("No", 3),
    ]
    export_df = export(
        spark,
        billed(
            1,
            attempted=[
                attempt(comment, f"2023-01-0{day}") for comment, day in outcomes
            ],
        ),
        billed(2, attempted=[attempt("No", "2023-01-01")]),
        billed(3, attempted=[attempt(SUCCESS_COMMENT, "2023-01-01")]),
        billed(4),
    )
    assert collect_sorted_tuples(attempts.failure_streaks(export_df)) == [
        (1, 6, 3, 2, date(2023, 1, 3)),
        (2, 1, 1, 1, None),
        (3, 1, 0, 0, date(2023, 1, 1)),
    ]


def test_holder_link_audit_matches_names_exactly(spark):
    documents = {1: "10", 2: "11", 3: "C10", 4: "10"}
    rows = [
        program(n, tomador="Ana", documento_cliente=document)
        for n, document in documents.items()
    ]
    members = [
        ("Ana", None),
        ("Ana", None),
        ("Ana", "Oro"),
        ("ana", None),
        (None, None),
    ]
    roster = [{"nombre_tomador": name, "plan_exequial": plan} for name, plan in members]
    inputs = export(spark, *rows, program(5)), table(spark, "member_roster", roster)
    assert collect_sorted_tuples(holders.audit_holder_links(*inputs)) == [
        ("Ana", 4, 2, 3, 2, "both"),
        ("Holder 5", 1, 1, 0, 0, "export_only"),
        ("ana", 0, 0, 1, 1, "roster_only"),
    ]


def test_winback_requires_later_application_and_different_program_code(spark):
    def make_application(fila: int, *datetime_parts: int, **overrides) -> dict:
        return program(
            fila,
            documento_cliente="7",
            fecha_solicitud=datetime(*datetime_parts),
            **overrides,
        )

    export_df = export(
        spark,
        cancelled(1, "2021-01-01", documento_cliente="7"),
        make_application(2, 2021, 1, 1),
        make_application(3, 2021, 1, 2, codigo_programa=1),
        make_application(5, 2021, 1, 3, 23),
        make_application(4, 2021, 1, 3, 23),
        cancelled(6, "2021-01-01"),
    )
    assert collect_sorted_tuples(holders.winbacks(export_df)) == [
        (1, 1, "7", 4, 2),
        (6, 6, "1006", None, None),
    ]


def test_cancellation_reasons_report_yearly_share_and_sum_only_valid_fees(spark):
    export_df = export(
        spark,
        cancelled(1, "2021-12-31 23:59:59"),
        cancelled(2, "2021-01-01", valor_ultima_cuota=1_200_000.0),
        cancelled(3, "2021-01-01", " - Costo - alto"),
        cancelled(4, "2021-01-01", "", valor_ultima_cuota=0.0),
        cancelled(5, None),
        program(6, fecha_rescindido="2021-01-01"),
    )
    assert collect_sorted_tuples(portfolio.cancellations_by_reason(export_df)) == [
        (None, "Costo", 1, 1.0, 120),
        (2021, None, 1, 0.25, 0),
        (2021, "Costo", 3, 0.75, 240),
    ]


@pytest.fixture(scope="module")
def lifetimes(spark):
    """Return two January programs (cancelled before starting and in March) and one May program."""
    may = {"fecha_solicitud": datetime(2020, 5, 31)}
    rows = (
        cancelled(1, "2019-06-01"),
        cancelled(2, "2020-03-31"),
        cancelled(3, "2020-06-01", **may),
    )
    return export(spark, *rows)


def test_cohort_retention_fills_months_through_latest_start_month(lifetimes):
    january = [
        (date(2020, 1, 1), n, 2, retained, retained / 2)
        for n, retained in enumerate([1, 1, 0, 0, 0])
    ]
    may = date(2020, 5, 1), 0, 1, 1, 1.0
    assert collect_sorted_tuples(portfolio.cohort_retention(lifetimes)) == [
        *january,
        may,
    ]


def test_monthly_movements_fill_gaps_and_have_null_rate_for_empty_portfolio(lifetimes):
    assert collect_sorted_tuples(portfolio.monthly_movements(lifetimes)) == [
        (date(2020, 1, 1), 2, 1, 1, 0.5),
        (date(2020, 2, 1), 0, 0, 1, 0.0),
        (date(2020, 3, 1), 0, 1, 0, 1.0),
        (date(2020, 4, 1), 0, 0, 0, None),
        (date(2020, 5, 1), 1, 0, 1, 0.0),
    ]


def test_churn_by_segment_distinguishes_missing_values_from_subtotals(spark):
    cases = [
        ("Inactivo ", None),
        ("Activo", None),
        *[("Activo", "sur")] * 2,
        ("?", "sur"),
    ]
    common_fields = {"nombre_plan": "oro", "q_mascotas": "0"}
    rows = [
        {"estado": status, "localidad": locality, **common_fields}
        for status, locality in cases
    ]
    expected_by_locality = [
        (None, 4, 1, 0.25, 1.0),
        ("nan", 2, 1, 0.5, 2.0),
        ("sur", 2, 0, 0.0, 0.0),
    ]
    assert collect_sorted_tuples(
        portfolio.churn_by_segment(table(spark, "prepared_features", rows))
    ) == [
        (locality, plan, pets, *metrics)
        for locality, *metrics in expected_by_locality
        for plan in (None, "oro")
        for pets in (None, "0")
    ]


def test_survival_counts_ties_as_at_risk_and_can_reach_zero(spark):
    durations = {"Inactivo": [0.0, math.nan, 10.0, 20.0, 30.0], "Activo": [5.0, 10.0]}
    rows = [
        {"estado": status, "duracion": days}
        for status in durations
        for days in durations[status]
    ]
    assert collect_sorted_tuples(
        portfolio.survival_by_plan(table(spark, "prepared_features", rows))
    ) == [
        ("nan", 10, 1, 4, 0.75),
        ("nan", 20, 1, 2, 0.375),
        ("nan", 30, 1, 1, 0.0),
    ]


def test_column_profile_distinguishes_missing_from_blank(spark):
    values = [(None, math.nan), ("", 1.0), ("  ", 1.0), ("\t", None), ("ñu🙂", 2.0)]
    rows = [{"parentesco": text, "edad_inscrito": age} for text, age in values]
    profile_df = quality.profile_columns(table(spark, "member_roster", rows), "roster")
    stats_by_column = {row.columna: row[2:] for row in profile_df.collect()}
    assert len(stats_by_column) == 7
    assert stats_by_column["parentesco"] == (5, 1, 2, 4, 3)
    assert stats_by_column["edad_inscrito"] == (5, 2, 0, 2, None)
    assert stats_by_column["plan_exequial"] == (5, 5, 0, 0, None)


def test_spelling_variants_are_counted_per_column(spark):
    kinships = ["Tío", "Tío", "el TIO.", "2", None]
    roster_df = table(
        spark, "member_roster", [{"parentesco": kinship} for kinship in kinships]
    )
    export_df = export(spark, program(1, localidad_venta="tio"))
    assert collect_sorted_tuples(
        quality.label_spellings(export_df, roster_df, STOP_WORDS)
    ) == [
        ("localidad_venta", "tio", "tio", 1, 1),
        ("parentesco", "2", "", 1, 1),
        ("parentesco", "Tío", "tio", 2, 2),
        ("parentesco", "el TIO.", "tio", 1, 2),
    ]


def test_imputation_means_include_values_being_replaced(spark):
    export_df = export(
        spark,
        cancelled(
            1, "2020-01-31", valor_cuota_1="sin factura", valor_ultima_cuota=-20.0
        ),
        cancelled(2, "2020-01-01"),
        program(3, inscritos_activos=None),
    )
    assert collect_sorted_tuples(programs.imputation_summary(export_df)) == [
        (2, 0, 2, 100, 50, 15, 1, 1)
    ]


def test_category_at_support_threshold_is_frequent(spark):
    attempted = [attempt("Usual", "2023-01-01")] * 99 + [attempt("Raro", "2023-01-01")]
    members = [("A", "Primo")] * 97 + [(name, "Hija") for name in "ABC"]
    roster = [
        {"nombre_tomador": n, "parentesco": k, "sucursal_venta": "Sede"}
        for n, k in members
    ]
    inputs = export(spark, billed(1, [{}], attempted)), table(
        spark, "member_roster", roster
    )
    assert collect_sorted_tuples(features.category_support(*inputs, STOP_WORDS)) == [
        ("comentario", "Raro", 1, 1, 1.0, True),
        ("comentario", "Usual", 99, 99, 1.0, True),
        ("parentesco", "hija", 3, 3, 3.0, True),
        ("parentesco", "primo", 97, 1, 3.0, False),
        ("profesion", "otros", 100, 3, 1.0, True),
    ]


def test_sentiment_lookback_window_is_300_days_inclusive(spark):
    latest = datetime(2023, 12, 1, 12)
    scored_notes = [
        (1, None, latest, 0.0, 0.0),
        (2, 7, latest - timedelta(300), 0.5, 0.25),
        (2, 7, latest - timedelta(300), 0.5, 0.25),
        (3, 7, latest - timedelta(300, seconds=1), 0.0, 1.0),
        (4, 7, latest, 1.0, math.nan),
        (5, 8, latest, None, 0.5),
    ]
    rows = [
        dict(zip(["nota_id", "codigo_programa", "fecha", "neg", "pos"], row))
        for row in scored_notes
    ]
    assert collect_sorted_tuples(
        notes.sentiment_by_program(table(spark, "program_notes", rows))
    ) == [
        (7, 2, 0.75, 0.25, "1"),
        (8, 1, None, 0.5, "0"),
    ]


def test_term_counts_ignore_duplicate_words_notes_and_export_rows(spark):
    texts = [
        (1, 1, "Mora y MORA"),
        (1, 1, "Mora y MORA"),
        (2, 1, "mora"),
        (3, 2, "mora, pagó"),
    ]
    note_rows = [
        dict(zip(["nota_id", "codigo_programa", "texto"], t))
        for t in [*texts, (4, 9, "x")]
    ]
    export_df = export(
        spark, program(1), cancelled(3, None, codigo_programa=1), program(2)
    )
    terms_df = notes.terms_by_status(
        table(spark, "program_notes", note_rows), export_df, STOP_WORDS
    )
    assert collect_sorted_tuples(terms_df) == [
        ("mora", 3, 2, 1, 0.5),
        ("pago", 1, 1, 0, 0.0),
    ]


def test_point_in_time_features_ignore_malformed_future_rows_and_undated_cancellations(
    spark,
):
    cutoff = date(2021, 1, 1)
    issued = [invoice("1/1/2021-1/2/2021", discount=10), invoice("2/1/2021-1/2/2021")]
    attempted = [
        attempt(SUCCESS_COMMENT, "2021-01-01"),
        attempt(SUCCESS_COMMENT, "2021-01-01", lag=1),
    ]
    export_df = export(
        spark,
        billed(1, issued, attempted),
        cancelled(2, "2021-01-01"),
        cancelled(3, "2021-06-30"),
        cancelled(4, "2021-07-01"),
        cancelled(5, None),
        program(6, fecha_solicitud=datetime(2021, 6, 30)),
        program(7, fecha_solicitud=datetime(2032, 1, 1), unnamed_21="spilled"),
    )
    assert collect_sorted_tuples(point_in_time.billing_features(export_df)) == [
        (1, cutoff, 366, 1, 10.0, 1, 1, 0, 0, 0, 0),
        (3, cutoff, 366, 0, None, 0, 0, 0, 0, 0, 1),
        (4, cutoff, 366, 0, None, 0, 0, 0, 0, 0, 0),
    ]
    earlier_cutoff_df = point_in_time.billing_features(
        export_df, cutoff_date=date(2020, 12, 31)
    )
    assert collect_sorted_tuples(earlier_cutoff_df, "codigo_programa", "label") == [
        (1, 0),
        (2, 1),
        (3, 0),
        (4, 0),
    ]


def test_duplicate_files_reference_alphabetically_first_match(spark):
    contents = {"c": "same", "a": "same", "b": "same ", "d": "same"}
    files = [{"file_name": name, "file_text": text} for name, text in contents.items()]
    duplicates_df = deliveries.find_duplicate_files(
        table(spark, "feature_files", files), "file_text"
    )
    assert collect_sorted_tuples(duplicates_df) == [("c", "a", 3), ("d", "a", 3)]
