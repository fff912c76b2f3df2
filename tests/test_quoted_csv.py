"""Test parallel reads of a single CSV file against Python's csv module, using synthetic files."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from lapsewatch.sources import quoted_csv
from lapsewatch.sources.quoted_csv import HeaderMismatchError, scan_csv
from tests.support import configured, collect_sorted_tuples

# Raw CSV fields. Some quotes are literal characters, which naive quote counting would misread.
FIELDS = [
    "",
    "7",
    "ñ\\",
    '5" pipe',
    '"a,b"',
    '""""',
    '"\n"',
    '"a\r\n\n"",""\nb,"',
    '"x\ny,z,0\n"',
]


@pytest.fixture
def small_splits(spark):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        yield


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_records_spanning_splits_match_csv_module(
    spark, tmp_path, small_splits, ending
):
    rng = random.Random(len(ending))
    records = [",".join(rng.choices(FIELDS, k=3)) * (i % 50 > 0) for i in range(1_000)]
    records[500] = '1,"' + 'many ""lines"",\n' * 400 + '",' + "long" * 1_000
    text = ending.join(["a,b c,d.e", *records, "a,b c,d.e", '1,2,"the\nend"'])
    (tmp_path / "one.csv").write_text("\N{BYTE ORDER MARK}" + text, newline="")

    header, *expected = filter(None, csv.reader(io.StringIO(text, newline="")))
    df = scan_csv(spark, str(tmp_path / "one.csv"))
    assert df.columns == header
    assert sorted([field or "" for field in row] for row in df.collect()) == sorted(
        expected
    )


def test_each_task_reads_only_its_own_split(spark, tmp_path, small_splits, monkeypatch):
    lines_per_task = []
    original_traced = quoted_csv._traced

    def record_line_counts(lines):
        counts_df = lines.groupBy(spark_partition_id()).count()
        lines_per_task.extend(count for _, count in counts_df.collect())
        return original_traced(lines)

    monkeypatch.setattr(quoted_csv, "_traced", record_line_counts)
    (tmp_path / "one.csv").write_text("a,b\n" + '"x\ny",1\n' * 2_000)
    assert (
        collect_sorted_tuples(scan_csv(spark, str(tmp_path / "one.csv")))
        == [("x\ny", "1")] * 2_000
    )
    assert sum(lines_per_task) == 4_001 and max(lines_per_task) < 400


def test_rejects_mismatched_headers_and_malformed_records(spark, tmp_path):
    (tmp_path / "0.csv").write_text('a,b\n"x\ny",1\n')
    (tmp_path / "1.csv").write_text('\n"a",b\nz,2')
    assert collect_sorted_tuples(scan_csv(spark, str(tmp_path))) == [
        ("x\ny", "1"),
        ("z", "2"),
    ]

    (tmp_path / "1.csv").write_text("b,a\n2,z\n")
    with pytest.raises(HeaderMismatchError):
        scan_csv(spark, str(tmp_path))
    (tmp_path / "1.csv").write_text('a,b\n"never closed,1\nz,2\n')
    with pytest.raises(Exception, match="MALFORMED"):
        scan_csv(spark, str(tmp_path)).collect()
