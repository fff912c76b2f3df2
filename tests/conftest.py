"""Shared Spark session and test data fixtures."""

import os
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from lapsewatch.jobs import churn
from lapsewatch.queries.runs import publish_retention_list
from lapsewatch.session import run_concurrently, create_session_builder
from lapsewatch.sources.tables import Tables
from tests import made_up
from tests.support import CLUSTER_LIKE_CONF, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        create_session_builder("lapsewatch-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny(spark) -> Tables:
    """Sample tables with about 170 export rows."""
    return Tables(spark, str(Path(os.environ["TEST_DATA_DIR"], "sf0.001")))


@pytest.fixture(scope="session")
def small(spark) -> Tables:
    """Sample tables with about 1,700 export rows."""
    return Tables(spark, str(Path(os.environ["TEST_DATA_DIR"], "sf0.01")))


@pytest.fixture(scope="session")
def dirty(spark, tmp_path_factory) -> Tables:
    """Synthetic tables with many nulls, duplicates, ties, skewed keys and malformed values."""
    data_dir = tmp_path_factory.mktemp("dirty")
    for name, rows in made_up.generate_dirty_tables().items():
        made_up.write_table(data_dir / f"{name}.parquet", name, rows)
    return Tables(spark, str(data_dir))


@pytest.fixture(params=["small", "dirty"])
def tables(request) -> Tables:
    """Input tables, parametrized over the sample and dirty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def full_runs(small, tmp_path_factory) -> dict[str, churn.ChurnRunResult | DataFrame]:
    """Production run results for each input type, plus the retention list. Each takes minutes."""
    workbooks = (
        small.read("export_workbooks"),
        small.read("roster_workbooks"),
        small.stop_words(),
    )
    jobs = {
        "features": partial(churn.run_from_features, small.read("prepared_features")),
        "tables": partial(churn.run_from_tables, *small.raw_inputs()),
        "workbooks": partial(churn.run_from_workbooks, *workbooks),
    }
    run_date = date(2024, 1, 15)
    runs = [
        partial(job, str(tmp_path_factory.mktemp(name)), run_date)
        for name, job in jobs.items()
    ]
    runs.append(partial(publish_retention_list, small.spark, small.folder))
    return dict(zip([*jobs, "retention_list"], run_concurrently(small.spark, runs)))


@pytest.fixture
def as_on_a_cluster(spark):
    """Configure Spark so that small inputs exercise the code paths used for large data."""
    with configured(spark, CLUSTER_LIKE_CONF):
        yield
