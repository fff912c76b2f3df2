"""Incrementally update stored tables from monthly exports.

Each export is applied as one atomic upsert, labelled with its date and a fingerprint of its rows.
A failure leaves the table consistent as of the last upsert, a restart skips exports that were
already applied, and an export with late-arriving rows is reapplied. A store tracks the inputs it
was built from and never serves stale data.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from lapsewatch.operators.sampling import random_draw
from lapsewatch.plans import features, updates
from lapsewatch.plans.features import FeatureTable
from lapsewatch.plans.programs import CODE
from lapsewatch.plans.updates import CUTOFF
from lapsewatch.session import run_concurrently
from lapsewatch.settings import FeatureSettings
from lapsewatch.sources.tables import Tables
from lapsewatch.storage.outputs import Output
from lapsewatch.storage.scratch import materialize
from lapsewatch.storage.upserts import UpsertTable

_INITIAL_LABEL = "first"


class ChangedExportError(ValueError):
    """The initial export differs from the one the stored table was created from."""


class ExportBatch(NamedTuple):
    """The rows of one export and their commit label."""

    label: str
    rows: DataFrame


def table_fingerprint(tables: Tables, name: str, cache_dir: str) -> str:
    """Return an input table's content fingerprint, cached in `cache_dir` by file listing.

    The rows are rescanned only when a file's name, size or modification time changes.
    """
    cache = Output(tables.spark, f"{cache_dir}/{name}")
    listing_key = _compute_fingerprint(tables.files(name))
    if not cache.has(f"{listing_key}-*"):
        cache.write({}, f"{listing_key}-{_compute_fingerprint(tables.read(name))}")
    return next(cache.commits(f"{listing_key}-*")).label.removeprefix(f"{listing_key}-")


def build_initial_batch(
    export_df: DataFrame, fingerprint: str | None = None
) -> ExportBatch:
    """Build the initial full-load batch. Passing the export's `table_fingerprint` saves a scan."""
    return ExportBatch(
        f"{_INITIAL_LABEL}-{fingerprint or _compute_fingerprint(export_df)}",
        updates.initial_export_as_update(export_df),
    )


def build_incremental_batches(incremental_df: DataFrame) -> list[ExportBatch]:
    """Build one batch per export date, oldest first."""
    return [
        ExportBatch(
            f"{export_date.isoformat()}-{fingerprint}",
            incremental_df.filter(col(CUTOFF) == export_date),
        )
        for export_date, fingerprint in sorted(
            incremental_df.groupBy(CUTOFF).agg(_fingerprint_agg(["fila"])).collect()
        )
    ]


def _fingerprint_agg(columns: list[str]) -> Column:
    """Return an aggregate that hashes the columns' content, independent of row order."""
    checksum = F.sum(random_draw(columns, seed=0).cast("decimal(38,0)"))
    return F.hex(xxhash64(count("*"), checksum))


def _compute_fingerprint(df: DataFrame) -> str:
    return df.agg(_fingerprint_agg(sorted(df.columns))).first()[0]


def _upsert_batches(
    table: UpsertTable,
    batches: list[ExportBatch],
    transform: Callable[[DataFrame], DataFrame],
    initial_transform: Callable[[DataFrame], DataFrame] | None = None,
) -> UpsertTable:
    for label, batch_df in batches:
        if table.has(label):
            continue
        if not label.startswith(_INITIAL_LABEL):
            table.append(transform(batch_df), label)
        elif not table.has(f"{_INITIAL_LABEL}*"):
            table.append((initial_transform or transform)(batch_df), label)
        else:
            raise ChangedExportError(
                "the stored table began with another first export; use a new folder for this one"
            )
    return table


def merge_exports(
    spark: SparkSession, batches: list[ExportBatch], output_dir: str
) -> UpsertTable:
    """Upsert the batches, with all sheet columns, into the programs table in `output_dir`.

    Rows without a program code have no merge key and are quarantined; see `read_quarantined_rows`.
    """
    quarantine = _get_quarantine_table(spark, output_dir)
    table = UpsertTable(spark, f"{output_dir}/programs", [CODE], updates.merge_programs)
    run_concurrently(
        spark,
        [
            lambda: _upsert_batches(
                table, batches, updates.program_rows, updates.full_program_rows
            ),
            lambda: _upsert_batches(quarantine, batches, updates.unmergeable),
        ],
    )
    return table


def read_quarantined_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the deduplicated rows quarantined by `merge_exports`."""
    return _get_quarantine_table(spark, output_dir).read()


def _get_quarantine_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{output_dir}/without_code", [CUTOFF, "fila"], DataFrame.distinct
    )


def extend_history(
    spark: SparkSession, batches: list[ExportBatch], output_dir: str
) -> UpsertTable:
    """Upsert the batches into the status history table in `output_dir`."""
    table = UpsertTable(spark, output_dir, [CODE], updates.merge_status_runs)
    return _upsert_batches(table, batches, updates.status_runs)


@dataclass(frozen=True)
class FeatureStore:
    """A persisted feature table that can be refreshed from incremental exports.

    An update changes the snapshot, means and thresholds, which also affects rows outside the
    update, so the final table is rebuilt in full. The expensive intermediates are reused: the store
    persists each program's digest and each holder's profile, and never rereads old payloads or the
    roster. These intermediates are keyed by fingerprints of their inputs.
    """

    spark: SparkSession
    folder: str
    stop_words: frozenset[str]
    settings: FeatureSettings = FeatureSettings()

    def create(
        self,
        export_df: DataFrame,
        roster_df: DataFrame,
        export_fingerprint: str | None = None,
        roster_fingerprint: str | None = None,
    ) -> DataFrame:
        """Build, persist and return the feature table for the initial export.

        Stored results with the same inputs and settings are reused, and the rest are rebuilt. If
        the initial export changes, all incremental exports must be replayed through `refresh`. An
        input whose `table_fingerprint` is provided is read only if it has changed.
        """
        digests_output, profiles_output, features_output = map(
            self._output, ("first_digests", "profiles", "features")
        )
        export_fingerprint = export_fingerprint or _compute_fingerprint(export_df)
        roster_fingerprint = f"{roster_fingerprint or _compute_fingerprint(roster_df)}-{self._settings_mark()}"

        def write_digests() -> None:
            if digests_output.last_label() != export_fingerprint:
                digests_df = features.program_digests(
                    updates.initial_export_as_update(export_df), also=[CUTOFF]
                )
                digests_output.write({"digests": digests_df}, export_fingerprint)

        def write_profiles() -> None:
            if profiles_output.last_label() != roster_fingerprint:
                profiles = features.build_holder_profiles(
                    roster_df, self.stop_words, self.settings
                )
                profiles_output.write(profiles._asdict(), roster_fingerprint)

        run_concurrently(self.spark, [write_digests, write_profiles])
        label = f"{self._inputs_mark()}-{_INITIAL_LABEL}"
        if not (
            features_output.last_label().startswith(self._inputs_mark())
            and features_output.has(label)
        ):
            features_output.write(
                self._combined(digests_output.read("digests"))._asdict(), label
            )
        return features_output.read("features", label)

    def refresh(self, batches: list[ExportBatch]) -> DataFrame:
        """Apply incremental exports and return the updated table, identical to a full rebuild."""
        if not self._output("profiles").last_label().endswith(self._settings_mark()):
            raise ValueError(
                "the store wasn't created with these settings; call `create` first"
            )
        initial_output = self._output("first_digests")
        digests_dir = f"{self.folder}/digests-{initial_output.last_label()}"
        digests_table = UpsertTable(
            self.spark, digests_dir, [CODE], updates.merge_programs
        )
        digests_table.upsert(
            updates.prepare_for_merge(initial_output.read("digests")), _INITIAL_LABEL
        )
        digests_df = materialize(
            _upsert_batches(digests_table, batches, updates.digest_rows).read()
        )
        self._output("features").write(
            self._combined(digests_df)._asdict(), self._inputs_mark()
        )
        return self.read()

    def read(self) -> DataFrame:
        """Return the current feature table."""
        return self._output("features").read("features")

    def _combined(self, digests_df: DataFrame) -> FeatureTable:
        position_cols = CUTOFF, "fila"
        program_features = features.build_program_features(
            digests_df, self.stop_words, self.settings, position_cols
        )
        profiles = FeatureTable(
            *map(self._output("profiles").read, FeatureTable._fields)
        )
        return features.build_feature_table(
            program_features, profiles, self.stop_words, self.settings, position_cols
        )

    def _inputs_mark(self) -> str:
        return "-".join(
            self._output(name).last_label() for name in ("first_digests", "profiles")
        )

    def _settings_mark(self) -> str:
        serialized = repr((self.settings, sorted(self.stop_words)))
        return hashlib.sha256(serialized.encode()).hexdigest()[:16]

    def _output(self, name: str) -> Output:
        return Output(self.spark, f"{self.folder}/{name}")
