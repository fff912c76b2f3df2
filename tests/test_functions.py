"""Edge-case tests for the column functions."""

import math
import re
import unicodedata
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, array_size, inline, lit

from lapsewatch.functions import dates, payloads, shares, status, text, values
from lapsewatch.operators.reshape import create_small_dataframe
from tests.made_up import STOP_WORDS
from tests.support import evaluate_column_function


def check(spark, function, cases: dict, data_type: str = "string") -> None:
    assert (
        dict(
            zip(
                cases, evaluate_column_function(spark, function, list(cases), data_type)
            )
        )
        == cases
    )


def test_parse_number(spark):
    valid = {"12": 12.0, " -1.5 ": -1.5, "+2e3": 2000.0, "007": 7.0, "1E-2": 0.01}
    invalid = [
        None,
        "",
        "nan",
        "Infinity",
        "12,5",
        "$ 21.500",
        ".5",
        "5.",
        "1d",
        "1\n",
        "\t1",
        "١",
    ]
    check(spark, values.parse_number, valid | dict.fromkeys(invalid))


def test_parse_whole_number_is_exact_beyond_double_precision(spark):
    integers = {
        "7": 7,
        "7.0": 7,
        "7e3": 7000,
        " -3 ": -3,
        "9007199254740993": 2**53 + 1,
    }
    check(
        spark,
        values.parse_whole_number,
        integers | dict.fromkeys(["7.5", "1e30", "9" * 19, "x"]),
    )


def test_parse_whole_number_rejects_fractions_before_rounding(spark):
    integers = {
        "700e-2": 7,
        "-0.07e2": -7,
        "7." + "0" * 50: 7,
        "0e-400": 0,
        "-0.0e99999999999": 0,
    }
    invalid = [
        "1e-30",
        "7.00000000000000000001",
        "701e-2",
        "1e-99999999999",
        "1e99999999999",
    ]
    check(spark, values.parse_whole_number, integers | dict.fromkeys([*invalid, None]))


def test_nullify_matching_is_case_sensitive(spark):
    cases = {
        "": None,
        "C12": None,
        "1M": None,
        "c12": "c12",
        "12": "12",
        " ": " ",
        None: None,
    }
    check(spark, lambda value: values.nullify_matching(value, "[CM]"), cases)


def test_recode_replaces_exact_matches_without_chaining(spark):
    cases = {"a": "b", "b": "c", "aa": "aa", None: None}
    check(spark, lambda value: values.recode(value, {"a": "b", "b": "c"}), cases)


def test_open_range_excludes_its_bounds(spark):
    cases = {
        0.0: False,
        1.0: True,
        9.0: True,
        10.0: False,
        None: False,
        math.nan: False,
    }
    check(spark, lambda value: values.in_open_range(value, 0, 10), cases, "double")


def test_shares_are_exact_at_the_threshold(spark):
    check(
        spark,
        lambda total: shares.share_of(total, 0.07),
        {100: 7.0, 10**15: 7e13},
        "bigint",
    )


def test_percentages_round_half_to_even(spark):
    check(
        spark,
        lambda part: shares.rounded_percent(part, lit(8)),
        {1: 12, 7: 88},
        "bigint",
    )
    check(
        spark, lambda total: shares.rounded_percent(lit(0), total), {0: None}, "bigint"
    )


def test_parse_time(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2023-01-02 03:04:05": datetime(2023, 1, 2, 3, 4, 5),
    }
    invalid = [
        "",
        " ",
        "20000",
        "2023-02-29",
        "2023-1-2",
        "2023-01-02T03:04:05",
        "0000-01-01",
    ]
    check(
        spark,
        dates.parse_time,
        valid | dict.fromkeys([*invalid, "2023-01-02 03:04:60"]),
    )


def test_parse_leading_date(spark):
    cases = {
        "2023-02-07T09:30": date(2023, 2, 7),
        "2023-02": None,
        "2023-02-31T00": None,
    }
    check(spark, dates.parse_leading_date, cases)


def test_period_start_and_end_are_parsed_independently(spark):
    cases = {
        r"01\/02\/2023 - 28\/02\/2023": [date(2023, 2, 1), date(2023, 2, 28)],
        "1/2/2023-9/3/2023-x": [date(2023, 2, 1), date(2023, 3, 9)],
        "31/02/2023 - 01/03/2023": [None, date(2023, 3, 1)],
        "01/02/2023": [date(2023, 2, 1), None],
        "01/02/23 - 01/03/20233": [None, None],
    }
    check(
        spark,
        lambda period: array(dates.period_start(period), dates.period_end(period)),
        cases,
    )


def test_elapsed_days_round_down(spark):
    start = lit("2023-01-01 18:00:00").cast("timestamp_ntz")
    cases = {
        datetime(2023, 1, 2, 6): 0,
        datetime(2023, 1, 2, 18): 1,
        datetime(2023, 1, 1, 17, 59, 59, 999999): -1,
        datetime(2022, 12, 31, 18): -1,
        None: None,
    }
    check(spark, lambda end: dates.elapsed_days(start, end), cases, "timestamp_ntz")


def test_state_and_detail(spark):
    cases = {
        "a - b - c": ["a", "b"],
        "a": ["a", None],
        "a -": ["a", ""],
        None: [None, None],
    }
    check(spark, lambda value: array(status.state(value), status.detail(value)), cases)


def test_churn_label(spark):
    check(
        spark,
        status.churn_label,
        {" Inactivo ": 1, "Activo": 0, "ACTIVO": None, None: None},
    )


def test_clean_text_examples(spark):
    cases = {
        "Ama de Casa": "ama casa",
        "¡Niño 3ro!": "niño",
        "hijo(a)": "hijoa",
        "más mas": "mas",
        "dé": "de",
        "_a_b_ sí\nsí\tsí": "a_b sisi\tsi",
        "": "",
        None: None,
    }
    check(spark, lambda value: text.clean_text(value, STOP_WORDS), cases)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.text("delÁáÑü _-7²\n\t\xa0́🙂", max_size=12), min_size=50, max_size=50)
)
def test_clean_text_matches_python_reference(spark, texts):
    def reference_clean_text(raw: str) -> str:
        allowed_chars = [
            c
            for c in raw.lower()
            if unicodedata.category(c)[0] in "LN" or c in " _\t\xa0"
        ]
        words = re.findall("[^ _](?:[^ ]*[^ _])?", "".join(allowed_chars))
        content_words = [
            word
            for word in words
            if word not in STOP_WORDS and not set(word) & set("7²")
        ]
        return " ".join(content_words).replace("á", "a")

    check(
        spark,
        lambda value: text.clean_text(value, STOP_WORDS),
        {t: reference_clean_text(t) for t in texts},
    )


def test_clean_text_does_not_truncate_long_input(spark):
    (cleaned,) = evaluate_column_function(
        spark, lambda v: text.clean_text(v, STOP_WORDS), ["el cobro, " * 50_000]
    )
    assert cleaned.split(" ") == ["cobro"] * 50_000


def test_compact_label(spark):
    cases = {"Plan de Oro": "planoro", None: "noIdentificado", "Otro": ""}
    check(spark, lambda value: text.compact_label(value, STOP_WORDS), cases)


def test_fold_name(spark):
    check(spark, text.fold_name, {"  ÍÑIGO   Güell\t ": "iñigo güell\t"})


def test_sentiment_label(spark):
    cases = {0.4: "1", 0.2: "2", 0.1 + 0.2: "0", None: "0"}
    check(
        spark,
        lambda negative: text.sentiment_label(negative, lit(0.3)),
        cases,
        "double",
    )


def test_parse_json_array_accepts_only_arrays_of_objects(spark):
    valid = {"[]": 0, " [ ] ": 0, '[{"a": 1}, {}]': 2, '[{"a": {"b": [1]}}]': 1}
    # Payloads corrupted on purpose for this test.
    malformed = [
        "",
        "]",
        "null",
        '{"a": 1}',
        '[{"a": 1}',
        "[{}] x",
        "[{}]]",
        "[{}],[{}]",
        "[{},]",
    ]
    unsupported = ["[1]", "[null]", "[{}, []]", "[{'a': 1}]", '[{"a": NaN}]', None]
    bracket_injections = ['[{"a":1}],[]] junk', "[],[]]", '[],[{"a":"0"}]]']
    cases = valid | dict.fromkeys(malformed + unsupported + bracket_injections)
    check(
        spark,
        lambda payload: array_size(payloads.parse_json_array(payload, ["a"])),
        cases,
    )


def test_attempt_positions_count_invalid_attempts(spark):
    valid = '{"Estado": "a - b", "FechaEnvio": "2023-01-02", "fechaidealpago": "2023-01-01"}'
    df = create_small_dataframe(
        spark, [(f'[{{"Estado": "a"}}, {valid}]',)], "payload string"
    )
    (attempt,) = df.select(
        inline(payloads.attempts("payload", ["comentario"]))
    ).collect()
    assert attempt.asDict() == {"posicion": 2, "comentario": "b"}
