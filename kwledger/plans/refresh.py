"""The monthly refresh: validate, merge feeds, enrich the catalog, insert new rows.

`prepare` builds the whole lazy plan for any set of batches at once. `refresh`
runs it against a master table: it writes the validation report and the
quarantined rows first, reads only the master partitions of the months the
batches report, and appends the inserted rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwledger import schema as S
from kwledger.operators import catalog as C
from kwledger.operators import enrich as E
from kwledger.operators import feeds as FD
from kwledger.operators import history as H
from kwledger.operators.files import list_feed_files
from kwledger.sources import master_table as M
from kwledger.session import new_run_dir, path_exists
from kwledger.sources.tables import Inputs


@dataclass
class Prepared:
    """The lazy intermediate frames of one refresh plan."""

    unit: tuple
    files: DataFrame
    checked: DataFrame
    valid: DataFrame
    rows: DataFrame
    feed_rows: DataFrame
    manifest: DataFrame
    merged: DataFrame
    catalog: DataFrame
    catalog_sheets: DataFrame
    updates: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return FD.validate_inputs(self.checked)

    @property
    def quarantined(self) -> DataFrame:
        return FD.quarantine_volume_cells(self.rows, self.unit)

    @property
    def enriched(self) -> DataFrame:
        return E.collapse_updates(self.updates, self.unit).select(
            *self.unit, "sheet", *S.KEY, "date", "search_volume"
        )


def prepare(
    inputs: Inputs,
    batch_filter: Column | None = None,
    legacy_defaults: bool = False,
    files: DataFrame | None = None,
    unit: tuple = FD.UNIT,
    checked: DataFrame | None = None,
) -> Prepared:
    """Build the refresh plan for the batches selected by `batch_filter` (all by default).

    `files` replaces the counted-file listing (a streaming run passes the files
    of one delivery, with the delivery day among the `unit` columns).
    `checked` replaces the file checks with an already materialised copy.
    """
    if files is None:
        files = list_feed_files(inputs.drop_files)
    if batch_filter is not None:
        files = files.where(batch_filter)
    if checked is None:
        checked = _written_once(FD.check_files(files, inputs.feed_cells, inputs.catalog_cells))
    valid = FD.valid_files(checked)
    rows = FD.data_rows(inputs.feed_cells, valid, unit)
    feed_rows = FD.feed_rows(rows, unit)
    manifest = FD.batch_manifest(valid, unit)
    merged = FD.merge_feeds(feed_rows, manifest, unit)
    catalog = C.catalog_rows(inputs.catalog_cells, legacy_defaults)
    updates = E.enrich_with_row_no(catalog, manifest, merged, unit)
    return Prepared(unit, files, checked, valid, rows, feed_rows, manifest, merged, catalog, C.catalog_sheets(inputs.catalog_cells), updates)


def _written_once(checked: DataFrame) -> DataFrame:
    """The file checks as a table in the shared work folder, instead of per-file scans repeated for each consumer.

    Spark knows the size of a table. So it sends this short list to the feed
    and catalog rows that it is joined to, rather than shuffling them.
    """
    spark = checked.sparkSession
    path = new_run_dir(spark, "checked") + "/files"
    checked.write.parquet(path)
    return spark.read.schema(checked.schema).parquet(path)


def import_master_table(inputs: Inputs, master_path: str) -> None:
    """Write the imported history as the partitioned master table."""
    single, repeated = H.split_history(inputs.master_history)
    M.write_master(single.unionByName(M.gathered(repeated)), master_path)


def touched_periods(manifest: DataFrame) -> list[tuple]:
    """Distinct (year, month) reported by the manifest: one per primary file at most."""
    return [(r["year"], r["month"]) for r in manifest.select("year", "month").distinct().collect()]


def refresh(
    spark: SparkSession,
    inputs: Inputs,
    master_path: str,
    run_dir: str,
    batch_filter: Column | None = None,
    legacy_defaults: bool = False,
    files: DataFrame | None = None,
    unit: tuple = FD.UNIT,
    plan: Prepared | None = None,
) -> DataFrame:
    """Apply the selected batches, or a prepared `plan`, to the master table; returns the inserted rows.

    Batches that were withdrawn from the table stay out, unless a prepared plan has them.
    """
    withdrawn = [] if plan else withdrawn_batches(spark, master_path)
    if withdrawn:
        delivered = ~F.col("batch").isin(withdrawn)
        batch_filter = delivered if batch_filter is None else batch_filter & delivered
    plan = plan or prepare(inputs, batch_filter, legacy_defaults, files, unit)
    staged = stage_new_rows(spark, inputs, master_path, run_dir, plan)
    M.append_master(H.as_master_rows(staged), master_path)
    return staged


def withdrawn_batches(spark: SparkSession, master_path: str) -> list[str]:
    """Names of the batches that were withdrawn from a master table."""
    log = f"{master_path}-withdrawn"
    return [r[0] for r in spark.read.parquet(log).select("withdrawn_batch").distinct().collect()] if path_exists(spark, log) else []


def stage_new_rows(spark: SparkSession, inputs: Inputs, master_path: str, run_dir: str, plan: Prepared) -> DataFrame:
    """Write the rows that a plan inserts to `run_dir`, without changing a master table that exists.

    Order of work: (1) check every file (once, kept in the work folder) and write the
    rejection report, the run's first result; (2) write the quarantined volume
    cells to a side table; a master table that doesn't exist yet is then
    imported from the history; (3) compute the inserted rows against only the
    touched master partitions (the winning updates are staged first, then the
    master is semi-joined against their keys) and stage them. Batches apply as if one after another: for each
    key the recorded row wins, then the earliest unit, the greatest sheet and
    the highest catalog row.
    """
    plan.rejected.write.parquet(f"{run_dir}/rejected_files")
    plan.quarantined.write.parquet(f"{run_dir}/quarantined_rows")
    if not path_exists(spark, master_path):
        import_master_table(inputs, master_path)

    master = M.read_master(spark, master_path).where(H.periods_filter(touched_periods(plan.manifest)))
    plan.updates.write.parquet(f"{run_dir}/updates")
    H.pick_updates(staged_updates(spark, run_dir), plan.unit).write.parquet(f"{run_dir}/winning_updates")
    winners = spark.read.parquet(f"{run_dir}/winning_updates")
    inserted = H.absent_from_table(winners, master).select(*plan.unit, "sheet", *S.KEY, "date", "search_volume")
    inserted.write.parquet(f"{run_dir}/inserted_rows")
    return spark.read.parquet(f"{run_dir}/inserted_rows")


def staged_updates(spark: SparkSession, run_dir: str) -> DataFrame:
    """All updates of a refresh that ran in `run_dir`, for jobs that go over them again."""
    return spark.read.parquet(f"{run_dir}/updates")


def append_missing(spark: SparkSession, staged: DataFrame, master_path: str) -> None:
    """Append those staged rows that a run which broke off has not appended yet."""
    periods = touched_periods(staged)
    master = M.read_master(spark, master_path).where(H.periods_filter(periods))
    M.append_master(H.as_master_rows(H.absent_from_table(staged, master)), master_path)


def backfill_new_rows(inputs: Inputs, batch_filter: Column | None = None, legacy_defaults: bool = False) -> DataFrame:
    """Rows a backfill of the selected batches inserts, as a lazy plan (no writes)."""
    plan = prepare(inputs, batch_filter, legacy_defaults)
    # Whether a key is recorded doesn't depend on how often, so the history is not deduplicated.
    return H.new_rows(plan.updates, inputs.master_history, plan.unit).select(
        *S.KEY, "date", "search_volume", *plan.unit, "sheet"
    )
