"""Test that streaming sentiment scoring of notes matches batch scoring."""

import pytest
from pyspark.sql.functions import lit

from lapsewatch.model.tone import fit_sentiment_model
from lapsewatch.plans.programs import CODE
from lapsewatch.streaming.notes import score_note_stream
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def study(tiny):
    return fit_sentiment_model(tiny.read("program_notes"), tiny.stop_words())


def test_stream_matches_batch_with_late_data_duplicates_and_restart(
    spark, tiny, study, tmp_path
):
    null_score = lit(None).cast("double")
    notes_df = tiny.read("program_notes").withColumns(
        {"neg": null_score, "pos": null_score}
    )
    input_dir = str(tmp_path / "inbox")
    models = [study.model]
    for batch_df in notes_df.filter("nota_id % 2 = 0"), notes_df.filter(
        "nota_id % 4 != 0"
    ):
        batch_df.write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(notes_df.schema).parquet(input_dir)
        result_df = score_note_stream(
            stream_df, models.pop, str(tmp_path / "job")
        ).catch_up()

    expected_df = study.notes.select(CODE, "sentimiento").dropna().distinct()
    assert (
        collect_sorted_tuples(result_df, CODE, "sentimiento")
        == collect_sorted_tuples(expected_df)
        != []
    )


def test_with_sentiment_does_not_drop_or_duplicate_rows(tiny, study):
    df = tiny.read("program_export").select("fila", CODE)
    sentiment_by_code = dict(study.notes.select(CODE, "sentimiento").collect())
    expected = [
        (row_id, code, sentiment_by_code.get(code))
        for row_id, code in collect_sorted_tuples(df)
    ]
    assert (
        collect_sorted_tuples(study.with_sentiment(df), "fila", CODE, "sentimiento")
        == expected
    )
