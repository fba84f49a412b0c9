"""Invariants of the insert-only master."""

from pyspark.sql import functions as F

from kwledger import schema as S
from kwledger.operators import history as H
from kwledger.plans import refresh as R
from kwledger.sources import master_table as M
from kwledger.sources.tables import Inputs


def _master_rows(spark, path):
    return sorted((tuple(r) for r in M.master_view(M.read_master(spark, path)).collect()), key=repr)


def test_repeated_batch_appends_nothing(spark, sf_small, tmp_path):
    inputs = Inputs.load(spark, sf_small)
    master = str(tmp_path / "master")
    R.import_master_table(inputs, master)
    first = R.refresh(spark, inputs, master, str(tmp_path / "run1"), F.col("batch") == "2026-12")
    before = _master_rows(spark, master)
    second = R.refresh(spark, inputs, master, str(tmp_path / "run2"), F.col("batch") == "2026-12")
    assert first.count() > 0
    assert second.count() == 0
    assert _master_rows(spark, master) == before


def test_batches_one_by_one_equal_all_at_once(spark, sf_small, tmp_path):
    inputs = Inputs.load(spark, sf_small)
    together, apart = str(tmp_path / "together"), str(tmp_path / "apart")
    R.import_master_table(inputs, together)
    R.import_master_table(inputs, apart)
    R.refresh(spark, inputs, together, str(tmp_path / "all"))
    batches = sorted(r[0] for r in inputs.drop_files.select("batch").distinct().collect())
    for i, batch in enumerate(batches):
        R.refresh(spark, inputs, apart, str(tmp_path / f"b{i}"), F.col("batch") == batch)
    assert _master_rows(spark, together) == _master_rows(spark, apart)


def test_recorded_rows_never_change_and_keys_stay_unique(spark, sf_small, tmp_path):
    inputs = Inputs.load(spark, sf_small)
    master = str(tmp_path / "master")
    R.import_master_table(inputs, master)
    R.refresh(spark, inputs, master, str(tmp_path / "run"))
    final = M.master_view(M.read_master(spark, master))
    imported = H.import_master(inputs.master_history).select(*S.MASTER)
    assert imported.exceptAll(final).count() == 0
    assert final.count() == final.select(*S.KEY).distinct().count()


def test_result_does_not_depend_on_partitioning(spark, sf_small):
    inputs = Inputs.load(spark, sf_small)
    shuffled = Inputs(
        inputs.drop_files.repartition(7),
        inputs.feed_cells.repartition(5, "row_no"),
        inputs.catalog_cells.repartition(3),
        inputs.master_history.repartition(11, "keywords"),
    )
    a = sorted((tuple(r) for r in R.backfill_new_rows(inputs).collect()), key=repr)
    b = sorted((tuple(r) for r in R.backfill_new_rows(shuffled).collect()), key=repr)
    assert a == b


def test_reports_from_the_master_table_equal_reports_from_history(spark, sf_small, tmp_path):
    from kwledger import jobs

    inputs = Inputs.load(spark, sf_small)
    master = str(tmp_path / "master")
    R.import_master_table(inputs, master)
    for name in ("volume_by_bank_month", "keyword_month_over_month", "keyword_search", "master_period_counts"):
        job = getattr(jobs, name)
        a = sorted((tuple(r) for r in job(spark, sf_small).collect()), key=repr)
        b = sorted((tuple(r) for r in job(spark, sf_small, master_path=master).collect()), key=repr)
        assert a == b, name


def test_master_table_records_which_batch_and_sheet_inserted_a_row(spark, sf_small, tmp_path):
    inputs = Inputs.load(spark, sf_small)
    master = str(tmp_path / "master")
    R.import_master_table(inputs, master)
    R.refresh(spark, inputs, master, str(tmp_path / "run"))
    table = M.read_master(spark, master)
    lineage = sorted(
        (tuple(r) for r in table.where(F.col("source_batch").isNotNull())
         .select(*S.KEY, "source_batch", "source_sheet").collect()),
        key=repr,
    )
    expected = sorted((tuple(r) for r in R.backfill_new_rows(inputs).select(*S.KEY, "batch", "sheet").collect()), key=repr)
    assert lineage == expected
    assert table.where(F.col("source_batch").isNull()).count() == H.import_master(inputs.master_history).count()
