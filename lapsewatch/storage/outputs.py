"""Versioned output folders with atomic commits.

Each write goes to its own subfolder and becomes visible only once an empty marker file of the same
name exists under `_committed`. A failed job leaves the previous commit current, a rerun supersedes
it, and nothing is ever deleted. Concurrent writers to the same folder are not supported.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.session import run_concurrently
from lapsewatch.storage.filesystem import create_marker, iter_file_names_descending


class Commit(NamedTuple):
    """A committed write: its one-based sequence number, writer-supplied label and folder."""

    number: int
    label: str
    folder: str


class Output:
    """A folder of numbered commits, each containing one or more named tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def commits(self, label: str = "*") -> Iterator[Commit]:
        """Yield commits from newest to oldest, optionally filtered by label."""
        pattern = f"{self.folder}/_committed/????????-????????-{label}"
        for commit_name in iter_file_names_descending(self.spark, pattern):
            commit_number, _, commit_label = commit_name.split("-", 2)
            yield Commit(
                int(commit_number), commit_label, f"{self.folder}/{commit_name}"
            )

    def last_label(self, skipping: str | tuple[str, ...] = ()) -> str:
        """Return the latest label not prefixed by `skipping`, or an empty string if none exists."""
        labels = (commit.label for commit in self.commits())
        return next((label for label in labels if not label.startswith(skipping)), "")

    def has(self, label: str = "*") -> bool:
        """Return whether any commit exists, optionally filtered by label."""
        return any(self.commits(label))

    def current(self, label: str = "*") -> str:
        """Return the folder of the latest commit, optionally filtered by label."""
        for commit in self.commits(label):
            return commit.folder
        raise FileNotFoundError(f"{self.folder} holds no finished output")

    def folders(self, since: str | None = None) -> list[str]:
        """List commit folders oldest first, starting at the latest one labelled `since`, if any."""
        folders = []
        for commit in self.commits():
            folders.append(commit.folder)
            if commit.label == since:
                break
        return folders[::-1] or [self.current()]

    @contextmanager
    def commit(self, label: str = "run") -> Iterator[str]:
        """Yield a new folder path and commit it if the block exits without an error."""
        commit_number = next((commit.number for commit in self.commits()), 0) + 1
        commit_name = f"{commit_number:08d}-{uuid4().hex[:8]}-{label}"
        yield f"{self.folder}/{commit_name}"
        create_marker(self.spark, f"{self.folder}/_committed/{commit_name}")

    def write(self, tables: Mapping[str, DataFrame], label: str = "run") -> "Output":
        """Write the named tables as Parquet in a single commit."""
        with self.commit(label) as folder:
            run_concurrently(
                self.spark,
                [
                    partial(df.write.parquet, f"{folder}/{name}")
                    for name, df in tables.items()
                ],
            )
        return self

    def read(self, table_name: str, label: str = "*") -> DataFrame:
        """Read a table from the latest commit, optionally filtered by label."""
        return self.spark.read.parquet(f"{self.current(label)}/{table_name}")
