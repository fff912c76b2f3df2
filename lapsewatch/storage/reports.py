"""Dated outputs of a churn run, written and read by all executors in parallel.

Output paths depend only on the run date, so readers see exactly one run per date:

    run-<date>/flagged.csv/   the flagged rows as CSV with a header
    run-<date>/codes.txt/     one line per flagged row
    run-<date>/summary.txt/   "name: value" lines with the totals and test metrics
    run-<date>/watchlist/     Parquet: the risk score of every active program, flagged or not

All outputs are staged and then published with a single rename, so they always belong to the same
run. A previous run for the same date is archived under `_superseded`; other dates are unaffected.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructType

from lapsewatch.functions.values import nan_as_null
from lapsewatch.operators.reshape import create_small_dataframe
from lapsewatch.schemas import camel_case
from lapsewatch.storage.filesystem import exists, move
from lapsewatch.storage.outputs import Output

FLAGGED = "flagged.csv"
CODES = "codes.txt"
SUMMARY = "summary.txt"
WATCHLIST = "watchlist"

_PROGRAM_CODE_COLUMN = "codigo_programa"

# RFC 4180 quoting. By default Spark escapes quotes with a backslash and trims whitespace on write.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class StagedRun:
    """Writer for a run's staged outputs, which are not yet visible to readers."""

    path: str
    run_date: date

    def write_flagged(
        self, flagged_df: DataFrame, camel_case_headers: bool = False
    ) -> None:
        """Write the flagged rows as CSV. Nulls, NaNs and empty strings become empty fields.

        Set `camel_case_headers` to match the header format of the feature files, so that jobs
        that read those files can also read this one.
        """
        double_columns = [
            name for name, dtype in flagged_df.dtypes if dtype == "double"
        ]
        cleaned_df = flagged_df.withColumns(
            {name: nan_as_null(name) for name in double_columns}
        )
        output_df = (
            cleaned_df.toDF(*map(camel_case, cleaned_df.columns))
            if camel_case_headers
            else cleaned_df
        )
        output_df.write.options(**_CSV_OPTIONS, emptyValue="").csv(
            f"{self.path}/{FLAGGED}"
        )

    def write_report(
        self, flagged_df: DataFrame, metrics: Mapping[str, object]
    ) -> None:
        """Write each flagged row's program code, and a summary with the totals and `metrics`."""
        spark = flagged_df.sparkSession
        flagged_df.select(col(_PROGRAM_CODE_COLUMN).cast("string")).dropna().write.text(
            f"{self.path}/{CODES}"
        )
        codes_df = spark.read.text(f"{self.path}/{CODES}")
        entry_count, program_count = codes_df.agg(
            count("*"), count_distinct("value")
        ).first()
        summary = {
            "run_date": self.run_date,
            "total_entradas": entry_count,
            "total_programas": program_count,
            **metrics,
        }
        text = "\n".join(f"{name}: {value}" for name, value in summary.items())
        create_small_dataframe(spark, [(text,)], "value string").write.text(
            f"{self.path}/{SUMMARY}"
        )

    def write_watchlist(self, risk_scores_df: DataFrame) -> None:
        """Write each program's risk score for comparison with later runs and events."""
        risk_scores_df.write.parquet(f"{self.path}/{WATCHLIST}")


@dataclass(frozen=True)
class RunOutputs:
    """Publisher and reader for the outputs of one `run_date` under `folder`."""

    spark: SparkSession
    folder: str
    run_date: date

    @property
    def path(self) -> str:
        """The path of the published run."""
        return f"{self.folder}/run-{self.run_date.isoformat()}"

    def output(self, prefix: str) -> Output:
        """Return the `Output` for the working tables in the sibling folder `<prefix>-<date>`."""
        return Output(self.spark, f"{self.folder}/{prefix}-{self.run_date.isoformat()}")

    @contextmanager
    def publishing(self) -> Iterator[StagedRun]:
        """Yield a staged run and publish it for this date if the block exits without an error."""
        run_id = f"{self.run_date.isoformat()}-{uuid4().hex[:8]}"
        staged_run = StagedRun(f"{self.folder}/_drafts/{run_id}", self.run_date)
        yield staged_run
        if exists(self.spark, self.path):
            move(self.spark, self.path, f"{self.folder}/_superseded/{run_id}")
        move(self.spark, staged_run.path, self.path)

    def read_flagged(self, schema: StructType | None = None) -> DataFrame:
        """Read the flagged rows using `schema`, or as string columns if it is omitted."""
        reader = self.spark.read.options(
            **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
        )
        return reader.csv(f"{self.path}/{FLAGGED}", schema)

    def read_summary(self) -> dict[str, str]:
        """Read the summary's "name: value" lines into a dict."""
        lines = self.spark.read.text(f"{self.path}/{SUMMARY}").collect()
        return dict(line.value.split(": ", 1) for line in lines)

    def read_report(self) -> DataFrame:
        """Return each program code's count (`entradas`) with the summary's date, totals and `tasa`."""
        summary = {name: lit(value) for name, value in self.read_summary().items()}
        return (
            self.spark.read.text(f"{self.path}/{CODES}")
            .groupBy(col("value").cast("bigint").alias(_PROGRAM_CODE_COLUMN))
            .agg(
                count("*").alias("entradas"),
                summary["run_date"].cast("date").alias("run_date"),
                summary["total_entradas"].cast("bigint").alias("total_entradas"),
                summary["total_programas"].cast("bigint").alias("total_programas"),
                summary["tasa"].try_cast("int").alias("tasa"),
            )
        )

    def read_watchlist(self) -> DataFrame:
        """Read the risk scores of all active programs."""
        if not exists(self.spark, self.path):
            raise FileNotFoundError(f"no run is published at {self.path}")
        return self.spark.read.parquet(f"{self.path}/{WATCHLIST}")
