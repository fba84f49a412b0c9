"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds drop_files, feed_cells, catalog_cells and master_history as
Parquet. Jobs that write (the refreshes, exports and streams) put their tables
in a fresh folder under spark.checkpoint.dir unless given an output path.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwledger import schema as S
from kwledger.operators import catalog as C
from kwledger.operators import files as FL
from kwledger.operators import history as H
from kwledger.plans import feed_reports as FR
from kwledger.plans import master_reports as MR
from kwledger.plans import models as ML
from kwledger.plans import refresh as R
from kwledger.plans import upkeep as UP
from kwledger.session import new_run_dir, path_exists, work_dir
from kwledger.sources import master_table as M
from kwledger.sources import workbooks as WB
from kwledger.sources.drop_folder import delivered_catalog, delivered_inputs
from kwledger.sources.tables import Inputs, read_table
from kwledger.streaming import drops as ST

MONTHLY_BATCH = "2026-12"
AUDIT_UPTO = "2026-11"


def _inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs.load(spark, data_dir)


# ---- files and validation -------------------------------------------------


def list_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed workbooks a run counts, with the sheet each one feeds."""
    return FL.list_feed_files(_inputs(spark, data_dir).drop_files)


def skipped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files a run does not count: lock files, hidden copies, non-workbooks."""
    return FL.skipped_files(_inputs(spark, data_dir).drop_files)


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted files that arrived on a later UTC day than the rest of their batch."""
    return FL.late_files(FL.list_feed_files(_inputs(spark, data_dir).drop_files))


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected feed workbook with each failed check."""
    return R.prepare(_inputs(spark, data_dir)).rejected


def quarantine_volume_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed rows whose volume cell is neither blank nor a whole number to a side table and return it."""
    path = new_run_dir(spark, "quarantine") + "/quarantined_rows"
    R.prepare(_inputs(spark, data_dir)).quarantined.write.parquet(path)
    return spark.read.parquet(path)


def feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded data rows of valid feed workbooks."""
    return R.prepare(_inputs(spark, data_dir)).feed_rows


def batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting month of each batch and sheet, from the primary volume header."""
    return R.prepare(_inputs(spark, data_dir)).manifest


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One volume per batch, sheet and keyword; the secondary feed wins."""
    return R.prepare(_inputs(spark, data_dir)).merged


# ---- catalog --------------------------------------------------------------


def catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog conformed to the eleven descriptive columns."""
    return C.catalog_rows(_inputs(spark, data_dir).catalog_cells)


def catalog_rows_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog conformed with the original tool's segment-name default rule."""
    return C.catalog_rows(_inputs(spark, data_dir).catalog_cells, legacy_defaults=True)


def catalog_header_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog worksheet: provided, defaulted and ignored headers."""
    return C.catalog_header_report(_inputs(spark, data_dir).catalog_cells)


def enrich_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated, described update rows for every batch and sheet."""
    return R.prepare(_inputs(spark, data_dir)).enriched


# ---- master ---------------------------------------------------------------


def import_master(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Import the history once as the partitioned master table and return it."""
    inputs = _inputs(spark, data_dir)
    path = master_path or new_run_dir(spark, "master") + "/master"
    R.import_master_table(inputs, path)
    return M.read_master(spark, path).select(*S.IMPORTED)


def _run_refresh(spark, data_dir, batch_filter, legacy_defaults=False, master_path=None) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    run_dir = new_run_dir(spark, "refresh")
    master_path = master_path or f"{run_dir}/master"
    R.refresh(spark, inputs, master_path, run_dir, batch_filter, legacy_defaults)
    return M.master_view(M.read_master(spark, master_path))


def monthly_refresh(spark: SparkSession, data_dir: str, batch: str = MONTHLY_BATCH, master_path: str | None = None) -> DataFrame:
    """Apply one batch to the master and return the resulting master."""
    return _run_refresh(spark, data_dir, F.col("batch") == batch, master_path=master_path)


def backfill_refresh(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Apply every delivered batch, in batch-name order, and return the final master."""
    return _run_refresh(spark, data_dir, None, master_path=master_path)


def master_after_batch(spark: SparkSession, data_dir: str, upto: str = AUDIT_UPTO) -> DataFrame:
    """The master as it stood after the batches named up to `upto`."""
    return _run_refresh(spark, data_dir, F.col("batch") <= upto)


def legacy_defaults_refresh(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Backfill with the original tool's segment-name default rule."""
    return _run_refresh(spark, data_dir, None, legacy_defaults=True, master_path=master_path)


def refresh_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a backfill of all batches inserts, with the batch and sheet of each."""
    return R.backfill_new_rows(_inputs(spark, data_dir))


def master_row_lineage(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Each row of the fully refreshed master with the batch and sheet that inserted it; null if it was imported."""
    run_dir = new_run_dir(spark, "lineage")
    master_path = master_path or f"{run_dir}/master"
    R.refresh(spark, _inputs(spark, data_dir), master_path, run_dir)
    return M.read_master(spark, master_path).select(*S.KEY, "search_volume", "source_batch", "source_sheet")


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worksheet rows of the delivered workbook files."""
    return WB.workbook_cells(spark.read.parquet(f"{data_dir}/workbook_files.parquet"))


def refresh_from_workbooks(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Apply the feed and catalog workbooks delivered as files to the master and return it."""
    run_dir = new_run_dir(spark, "workbooks")
    inputs = delivered_inputs(
        spark.read.parquet(f"{data_dir}/workbook_files.parquet"), read_table(spark, data_dir, "master_history"), f"{run_dir}/cells"
    )
    master_path = master_path or f"{run_dir}/master"
    R.refresh(spark, inputs, master_path, run_dir)
    return M.master_view(M.read_master(spark, master_path))


def align_master(spark: SparkSession, data_dir: str, aligned_path: str | None = None) -> DataFrame:
    """Write the master in the current catalog's descriptions as a new table and return it."""
    inputs = _inputs(spark, data_dir)
    run_dir = new_run_dir(spark, "aligned")
    path = aligned_path or f"{run_dir}/master"
    UP.write_aligned_master(inputs, C.catalog_rows(inputs.catalog_cells), f"{run_dir}/restated", path)
    return M.read_master(spark, path).select(*S.IMPORTED)


WITHDRAWN_BATCH = "2026-11"


def withdraw_batch(spark: SparkSession, data_dir: str, batch: str = WITHDRAWN_BATCH) -> DataFrame:
    """Apply every batch, then withdraw one; returns the master as if it had never been delivered."""
    inputs, run_dir = _inputs(spark, data_dir), new_run_dir(spark, "withdrawal")
    plan = R.prepare(inputs)
    R.refresh(spark, inputs, f"{run_dir}/master", run_dir, plan=plan)
    plan = replace(plan, updates=R.staged_updates(spark, run_dir))
    UP.withdraw_batch(spark, plan, f"{run_dir}/master", batch, f"{run_dir}/without")
    return M.master_view(M.read_master(spark, f"{run_dir}/without"))


def adopt_catalog_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the master in the delivered catalog edition and apply the deliveries that came with it."""
    run_dir = new_run_dir(spark, "adoption")
    files, history = spark.read.parquet(f"{data_dir}/workbook_files.parquet"), read_table(spark, data_dir, "master_history")
    inputs, master_path = delivered_inputs(files, history, f"{run_dir}/cells"), f"{run_dir}/master"
    plan = R.prepare(inputs)
    UP.write_aligned_master(inputs, plan.catalog, f"{run_dir}/restated", master_path)
    restated = replace(plan, updates=UP.restate(plan.updates, plan.catalog))
    R.refresh(spark, inputs, master_path, run_dir, plan=restated)
    return M.master_view(M.read_master(spark, master_path))


def compact_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gather the files that daily runs left in the master table; returns its rows with the file that holds each."""
    master_path, _ = run_deliveries(spark, _inputs(spark, data_dir), data_dir)
    UP.compact_master(spark, master_path, f"{master_path}-compact")
    table = M.read_master(spark, f"{master_path}-compact")
    # Files of different months can have the same last name.
    return table.select(*S.MASTER, F.substring_index("_metadata.file_path", "/", -3).alias("data_file"))


def apply_corrections(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Apply every batch and the volumes they correct; returns the corrected master.

    Replaced figures are logged beside the master table, in `<master_path>-corrections`.
    """
    inputs, run_dir = _inputs(spark, data_dir), new_run_dir(spark, "corrections")
    master_path = master_path or f"{run_dir}/master"
    plan = R.prepare(inputs)
    R.refresh(spark, inputs, master_path, run_dir, plan=plan)
    plan = replace(plan, updates=R.staged_updates(spark, run_dir))
    return M.master_view(UP.apply_corrections(spark, plan, master_path, f"{master_path}-corrections"))


def catalog_edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords that the delivered catalog edition adds, drops or describes differently."""
    work_dir(spark)
    # Decoded once, though headers and rows are read apart.
    delivered = delivered_catalog(spark.read.parquet(f"{data_dir}/workbook_files.parquet")).checkpoint()
    return C.edition_changes(catalog_rows(spark, data_dir), C.catalog_rows(delivered))


def blocked_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volumes offered for recorded keys that the insert-only rule ignores."""
    inputs = _inputs(spark, data_dir)
    plan = R.prepare(inputs)
    # Only months that were delivered again can hold a recorded key of the deliveries.
    history = inputs.master_history.where(H.periods_filter(R.touched_periods(plan.manifest)))
    return H.blocked_corrections(plan.enriched, H.import_master(history, ("search_volume",)))


# ---- feed and catalog reports ---------------------------------------------



def _plan(spark: SparkSession, data_dir: str) -> R.Prepared:
    return R.prepare(_inputs(spark, data_dir))


def orphan_feed_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed keywords no catalog row tracks; candidates for the catalog."""
    return FR.orphan_feed_keywords(_plan(spark, data_dir))


def missing_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog keywords without a volume, by cause."""
    return FR.missing_volume_report(_plan(spark, data_dir))


def secondary_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary against secondary volumes for keywords both feeds delivered."""
    return FR.secondary_overrides(_plan(spark, data_dir))


def feed_duplicate_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords repeated inside one feed file."""
    return FR.feed_duplicate_keywords(_plan(spark, data_dir))


def header_folder_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary files whose header month differs from the batch folder's."""
    return FR.header_folder_mismatch(_plan(spark, data_dir))


def catalog_case_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog keywords repeated for one bank in another case spelling."""
    return FR.catalog_case_twins(catalog_rows(spark, data_dir))


def multi_bank_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog keywords listed under several banks of one sheet."""
    return FR.multi_bank_keywords(catalog_rows(spark, data_dir))


def near_miss_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan feed keywords that differ from a catalog keyword only by white space or Unicode form."""
    return FR.near_miss_keywords(_plan(spark, data_dir))


def catalog_coverage_by_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each sheet's catalog that received a volume, per batch."""
    return FR.catalog_coverage_by_sheet(_plan(spark, data_dir))


def _batch_names(inputs: Inputs) -> list[str]:
    # One name per delivered batch folder: a short list of months.
    return sorted(r["batch"] for r in inputs.drop_files.select("batch").distinct().collect())


def sheet_batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and sheet: feeds arrived, usable, row counts and outcome."""
    inputs = _inputs(spark, data_dir)
    return FR.sheet_batch_status(R.prepare(inputs), inputs.drop_files, _batch_names(inputs))


def refresh_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch control totals of a full backfill."""
    inputs = _inputs(spark, data_dir)
    plan = R.prepare(inputs)
    inserted = H.new_rows(plan.updates, inputs.master_history, plan.unit)
    return FR.refresh_control_totals(plan, inserted, inputs.drop_files)


def translation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog keywords linked through shared English translations."""
    return FR.translation_clusters(catalog_rows(spark, data_dir))


# ---- master analytics -----------------------------------------------------

PIVOT_YEAR = 2025
SEARCH_TERM = "card"
SAMPLE_FRACTION = 0.01


def _master(
    spark: SparkSession, data_dir: str, payload: tuple = ("search_volume",), master_path: str | None = None
) -> DataFrame:
    """The master a report reads, with only the payload columns it needs.

    With `master_path` the report scans the written master table, which is
    already one row per key; otherwise it imports the history on the fly.
    """
    if master_path is not None:
        return M.read_master(spark, master_path).select("row_no", *S.KEY, *payload)
    return H.import_master(_inputs(spark, data_dir).master_history, payload)


_FULL = ("date", "search_volume", "remarks")


def volume_by_bank_month(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Total recorded volume per market, bank and month."""
    return MR.volume_by_bank_month(_master(spark, data_dir, master_path=master_path))


def year_to_date_by_bank(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Cumulative volume per market and bank from January."""
    return MR.year_to_date_by_bank(_master(spark, data_dir, master_path=master_path))


def master_period_counts(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Control totals of the master per month."""
    return MR.master_period_counts(_master(spark, data_dir, ("date", "search_volume"), master_path))


def series_gaps(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Keyword series with holes between their first and last month."""
    return MR.series_gaps(_master(spark, data_dir, master_path=master_path))


def keyword_first_seen(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """First tracked month, and first month with a volume, per market and keyword."""
    return MR.keyword_first_seen(_master(spark, data_dir, master_path=master_path))


def volume_spikes(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Keyword-months at three times or more the previous month's volume."""
    return MR.volume_spikes(_master(spark, data_dir, master_path=master_path))


def keyword_month_over_month(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Change against the previous calendar month."""
    return MR.keyword_month_over_month(_master(spark, data_dir, master_path=master_path))


def keyword_year_over_year(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Change against the same month a year earlier."""
    return MR.keyword_year_over_year(_master(spark, data_dir, master_path=master_path))


def rolling_three_month_volume(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Trailing three-month mean volume per series."""
    return MR.rolling_three_month_volume(_master(spark, data_dir, master_path=master_path))


def country_month_volume(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Volume per market and month, each keyword counted once."""
    return MR.country_month_volume(_master(spark, data_dir, master_path=master_path))


def top_keywords_by_country(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Ten most searched keywords per market and month."""
    return MR.top_keywords_by_country(_master(spark, data_dir, master_path=master_path))


def keyword_rank_within_bank(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Rank of each keyword within its market, bank and month."""
    return MR.keyword_rank_within_bank(_master(spark, data_dir, master_path=master_path))


def bank_share_of_search(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Each bank's share of its market's volume per month."""
    return MR.bank_share_of_search(_master(spark, data_dir, master_path=master_path))


def segment_rollup(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Volume rolled up bank, segment, market, all markets."""
    return MR.segment_rollup(_master(spark, data_dir, master_path=master_path))


def keyword_year_pivot(spark: SparkSession, data_dir: str, year: int = PIVOT_YEAR, master_path: str | None = None) -> DataFrame:
    """A year of each series' volumes as twelve month columns."""
    return MR.keyword_year_pivot(_master(spark, data_dir, master_path=master_path), year)


def keyword_search(spark: SparkSession, data_dir: str, term: str = SEARCH_TERM, master_path: str | None = None) -> DataFrame:
    """Master rows whose keyword contains a term, ignoring case."""
    return MR.keyword_search(_master(spark, data_dir, _FULL, master_path), term)


def cross_market_keywords(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Keywords tracked in several markets."""
    return MR.cross_market_keywords(_master(spark, data_dir, master_path=master_path))


def descriptor_drift(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Keywords whose descriptive columns changed over time."""
    return MR.descriptor_drift(_master(spark, data_dir, master_path=master_path))


def history_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys recorded more than once in the history."""
    return MR.history_duplicate_keys(_inputs(spark, data_dir).master_history)


def history_case_split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords recorded under several case spellings."""
    return MR.history_case_split_keys(_inputs(spark, data_dir).master_history)


def approx_distinct_keywords(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Estimated distinct keywords per market and month."""
    return MR.approx_distinct_keywords(_master(spark, data_dir, master_path=master_path))


def approx_volume_quantiles(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Approximate volume percentiles per market."""
    return MR.approx_volume_quantiles(_master(spark, data_dir, master_path=master_path))


def approx_top_keywords(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Keywords carrying at least one percent of their market's volume."""
    return MR.heavy_keywords(_master(spark, data_dir, master_path=master_path))


def sample_master_by_country(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION, master_path: str | None = None) -> DataFrame:
    """A one-percent Bernoulli sample of master rows."""
    return MR.sample_master(_master(spark, data_dir, _FULL, master_path), fraction)


# ---- streaming ------------------------------------------------------------



def _listing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # A stream reads folders or patterns; this pattern fits the table as one file and as a folder of part files.
    return ST.read_drop_stream(spark, f"{data_dir}/drop_files.parque[t]")


def stream_validation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate files as they land; returns the accumulated rejection log."""
    inputs = _inputs(spark, data_dir)
    run_dir = new_run_dir(spark, "validation-log")
    query = ST.start_validation_log(
        _listing_stream(spark, data_dir), inputs.feed_cells, inputs.catalog_cells, f"{run_dir}/log", f"{run_dir}/checkpoint"
    )
    query.awaitTermination()
    return ST.read_validation_log(spark, f"{run_dir}/log")


def stream_batch_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files arrived per batch and UTC day, maintained as files land."""
    run_dir = new_run_dir(spark, "arrivals")
    query = ST.start_batch_arrivals(_listing_stream(spark, data_dir), f"{run_dir}/summary", f"{run_dir}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{run_dir}/summary")


def run_deliveries(spark: SparkSession, inputs: Inputs, data_dir: str, before_day: dt.date | None = None) -> tuple[str, str]:
    """Receive the listing as a stream and apply its deliveries to a new master; returns the paths of master and state."""
    run_dir = new_run_dir(spark, "incremental")
    master_path = f"{run_dir}/master"
    state = f"{run_dir}/state"
    # The listing is received whole before any day is applied.
    query = ST.start_incremental_refresh(
        _listing_stream(spark, data_dir), inputs, master_path, state, f"{run_dir}/checkpoint", dt.date(1900, 1, 1)
    )
    query.awaitTermination()
    ST.apply_complete_deliveries(spark, inputs, master_path, state, before_day)
    if not path_exists(spark, master_path):
        R.import_master_table(inputs, master_path)
    return master_path, state


def incremental_refresh(spark: SparkSession, data_dir: str, before_day: dt.date | None = None) -> DataFrame:
    """Apply deliveries to the master as they land; returns the master after all of them.

    A scheduled run passes its own day as `before_day`, so that it leaves the day's delivery until it is complete.
    """
    master_path, _ = run_deliveries(spark, _inputs(spark, data_dir), data_dir, before_day)
    return M.master_view(M.read_master(spark, master_path))


def refresh_run_log(spark: SparkSession, data_dir: str, before_day: dt.date | None = None) -> DataFrame:
    """Apply deliveries as they land; returns the log with one row per daily run."""
    _, state = run_deliveries(spark, _inputs(spark, data_dir), data_dir, before_day)
    return ST.read_run_log(spark, state)


# ---- workbook export --------------------------------------------------------


def export_master_workbooks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fully refreshed master as workbooks for analysts; returns the rows that they hold."""
    folder = out_dir or new_run_dir(spark, "master-workbooks")
    WB.export_master(backfill_refresh(spark, data_dir), folder).write.parquet(f"{folder}/_written")
    return WB.read_master_workbooks(spark, folder)


def export_sheet_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each batch and sheet's merged volumes as a workbook; returns the rows read back."""
    plan = _plan(spark, data_dir)
    folder = out_dir or new_run_dir(spark, "updates")
    rows = plan.merged.join(plan.manifest.select("batch", "sheet", "volume_header"), ["batch", "sheet"])
    headers = {"keywords": "Keywords", "search_volume": F.col("volume_header")}
    WB.export_workbooks(rows, ["batch", "sheet"], folder, headers=headers).write.parquet(f"{folder}/_written")
    written = spark.read.parquet(f"{folder}/_written")
    cells = WB.decode_files(written)
    headers = cells.where((F.col("worksheet_index") == 0) & (F.col("row_no") == 1)).select(
        "path", F.get("cells", 1).alias("volume_header")
    )
    data = cells.where(F.col("row_no") >= 2).select(
        "path",
        F.get("cells", 0).alias("keywords"),
        F.get("cells", 1).cast("long").alias("search_volume"),
    )
    return data.join(headers, "path").join(written, "path").select("batch", "sheet", "keywords", "search_volume", "volume_header")


# ---- estimates ----------------------------------------------------------------



def forecast_next_month_volume(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Next month's volume per keyword series, from a damped linear trend."""
    # The import keeps every month of the history.
    months = None if master_path else _inputs(spark, data_dir).master_history
    return ML.forecast_next_month(_master(spark, data_dir, master_path=master_path), months=months)


def impute_missing_volumes(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Estimates for the master's blank volumes."""
    return ML.impute_missing_volumes(_master(spark, data_dir, ("date", "search_volume"), master_path))


def suggest_keyword_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """A keyword group for each orphan feed keyword, learned from the catalog."""
    plan = _plan(spark, data_dir)
    model = ML.train_grouping_model(plan.catalog)
    orphans = FR.orphan_feed_keywords(plan).select("sheet", "keywords")
    return ML.suggest_grouping(model, orphans)


def keyword_grouping_volume(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Volume per market, keyword group and month, each keyword counted once."""
    return MR.keyword_grouping_volume(_master(spark, data_dir, master_path=master_path))


def feed_volume_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and sheet: merged volume split into catalogued and orphan keywords."""
    return FR.feed_volume_reconciliation(_plan(spark, data_dir))


def demand_index(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Each bank's search demand per market, indexed over keywords recorded in neighbouring months."""
    return MR.demand_index(_master(spark, data_dir, master_path=master_path))


def bank_volume_change(spark: SparkSession, data_dir: str, master_path: str | None = None) -> DataFrame:
    """Each bank's monthly volume per market against the month before."""
    return MR.bank_volume_change(_master(spark, data_dir, master_path=master_path))
