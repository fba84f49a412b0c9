"""Reports on deliveries, feeds and the catalog, for the people running the refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwledger import schema as S
from kwledger.functions import fold_keyword
from kwledger.functions.text import loose_form
from kwledger.plans.refresh import Prepared
from kwledger.session import ship_package


def _catalog_keys(plan: Prepared) -> DataFrame:
    return plan.catalog.select("sheet", fold_keyword("keywords").alias("c_keyword")).distinct()


def orphan_feed_keywords(plan: Prepared) -> DataFrame:
    """Merged feed keywords that no catalog row of their sheet tracks."""
    cat = _catalog_keys(plan).withColumnRenamed("sheet", "c_sheet")
    sheets = plan.catalog_sheets
    cond = (F.col("sheet") == F.col("c_sheet")) & F.col("keywords").eqNullSafe(F.col("c_keyword"))
    return (
        plan.merged.join(sheets, "sheet", "left_semi")
        .join(cat, cond, "left_anti")
        .select(*plan.unit, "sheet", "keywords", "search_volume", "source")
    )


def missing_volume_report(plan: Prepared) -> DataFrame:
    """Catalog keywords left without a volume, and whether the feeds lacked them or gave a blank."""
    keys = [*plan.unit, "sheet"]
    blanks = plan.enriched.where(F.col("search_volume").isNull())
    hits = plan.merged.where(F.col("search_volume").isNull()).select(
        *[F.col(c).alias(f"m_{c}") for c in keys], F.col("keywords").alias("m_keywords")
    ).withColumn("m_hit", F.lit(True))
    cond = F.col("keywords").eqNullSafe(F.col("m_keywords"))
    for c in keys:
        cond = cond & (F.col(c) == F.col(f"m_{c}"))
    return (
        blanks.join(hits, cond, "left")
        .groupBy(*keys, "bank", "keywords")
        .agg(F.count("*").alias("rows"), F.max("m_hit").alias("hit"))
        .select(
            *keys,
            "bank",
            "keywords",
            F.when(F.col("hit"), "blank_volume").otherwise("not_in_feeds").alias("reason"),
            "rows",
        )
    )


def secondary_overrides(plan: Prepared) -> DataFrame:
    """Keywords both feeds delivered: the last primary and last secondary volume, and whether they differ."""
    keys = [*plan.unit, "sheet"]
    rows = plan.feed_rows.withColumn("keywords", fold_keyword("keywords"))

    def last_of(feed):
        return F.max(F.when(F.col("source") == feed, F.struct("row_no", "search_volume")))

    return (
        rows.groupBy(*keys, "keywords")
        .agg(last_of("primary").alias("p"), last_of("secondary").alias("s"))
        .where(F.col("p").isNotNull() & F.col("s").isNotNull())
        .select(
            *keys,
            "keywords",
            F.col("p.search_volume").alias("primary_volume"),
            F.col("s.search_volume").alias("secondary_volume"),
            (~F.col("p.search_volume").eqNullSafe(F.col("s.search_volume"))).alias("changed"),
        )
    )


def feed_duplicate_keywords(plan: Prepared) -> DataFrame:
    """Keywords repeated inside one feed file, where the later row silently wins."""
    keys = [*plan.unit, "source", "sheet"]
    rows = plan.feed_rows.withColumn("keywords", fold_keyword("keywords"))
    return (
        rows.groupBy(*keys, "keywords")
        .agg(
            F.count("*").alias("rows"),
            (
                F.countDistinct("search_volume")
                + F.max(F.col("search_volume").isNull()).cast("int")
            ).cast("int").alias("distinct_volumes"),
            F.max(F.struct("row_no", "search_volume")).alias("last"),
        )
        .where(F.col("rows") >= 2)
        .select(*keys, "keywords", "rows", "distinct_volumes", F.col("last.search_volume").alias("kept_volume"))
    )


def header_folder_mismatch(plan: Prepared) -> DataFrame:
    """Primary files whose volume header names another month than their batch folder."""
    folder = F.try_to_date(F.concat(F.substring("batch", 1, 7), F.lit("-01")), "yyyy-MM-dd")
    return (
        plan.manifest.withColumn("folder_date", folder)
        .where(~F.col("date").eqNullSafe(F.col("folder_date")))
        .select("batch", "sheet", "volume_header", F.col("date").alias("header_date"), "folder_date")
    )


def catalog_case_twins(catalog: DataFrame) -> DataFrame:
    """Catalog rows repeating a keyword for one bank in another case spelling."""
    return (
        catalog.where(F.col("keywords").isNotNull())
        .groupBy("sheet", "bank", fold_keyword("keywords").alias("keyword"))
        .agg(F.array_sort(F.collect_set("keywords")).alias("variants"), F.count("*").alias("catalog_rows"))
        .where(F.size("variants") >= 2)
    )


def multi_bank_keywords(catalog: DataFrame) -> DataFrame:
    """Catalog keywords listed under several banks of one sheet."""
    return (
        catalog.where(F.col("keywords").isNotNull())
        .groupBy("sheet", fold_keyword("keywords").alias("keyword"))
        .agg(F.array_sort(F.collect_set("bank")).alias("banks"), F.count("*").alias("catalog_rows"))
        .withColumn("bank_count", F.size("banks"))
        .where(F.col("bank_count") >= 2)
        .select("sheet", "keyword", "banks", "bank_count", "catalog_rows")
    )


def near_miss_keywords(plan: Prepared) -> DataFrame:
    """Orphan feed keywords equal to a catalog keyword once white space and Unicode form are ignored."""
    ship_package(plan.catalog.sparkSession)
    orphans = orphan_feed_keywords(plan).where(F.col("keywords").isNotNull()).select(
        *plan.unit, "sheet", F.col("keywords").alias("feed_keyword")
    ).withColumn("loose", loose_form(F.col("feed_keyword")))
    cat = (
        _catalog_keys(plan)
        .where(F.col("c_keyword").isNotNull())
        .select("sheet", F.col("c_keyword").alias("catalog_keyword"))
        .withColumn("loose", loose_form(F.col("catalog_keyword")))
    )
    return (
        orphans.join(cat, ["sheet", "loose"])
        .where(F.col("feed_keyword") != F.col("catalog_keyword"))
        .select(*plan.unit, "sheet", "feed_keyword", "catalog_keyword")
        .distinct()
    )


def catalog_coverage_by_sheet(plan: Prepared) -> DataFrame:
    """Share of each sheet's catalog that received a volume, per batch."""
    keys = [*plan.unit, "sheet"]
    orphans = orphan_feed_keywords(plan).groupBy(*keys).agg(F.count("*").alias("orphan_keywords"))
    return (
        plan.enriched.groupBy(*keys)
        .agg(F.count("*").alias("update_rows"), F.count("search_volume").alias("with_volume"))
        .join(orphans, keys, "left")
        .select(
            *keys,
            "update_rows",
            "with_volume",
            (F.col("update_rows") - F.col("with_volume")).alias("without_volume"),
            (F.col("with_volume") / F.col("update_rows")).cast("double").alias("coverage"),
            F.coalesce(F.col("orphan_keywords"), F.lit(0)).cast("long").alias("orphan_keywords"),
        )
    )


def sheet_batch_status(plan: Prepared, drop_files: DataFrame, batch_names: list[str]) -> DataFrame:
    """Per batch and sheet: which feeds arrived and were usable, their rows, and the outcome."""
    checked = plan.checked.select(
        "batch",
        "sheet",
        "feed",
        (F.size("reasons") == 0).alias("ok"),
    )
    files = checked.groupBy("batch", "sheet").agg(
        F.max((F.col("feed") == "primary") & F.col("ok")).alias("primary_ok"),
        F.max((F.col("feed") == "secondary") & F.col("ok")).alias("secondary_ok"),
        F.sum((~F.col("ok")).cast("long")).alias("rejected_files"),
    )
    counts = plan.feed_rows.groupBy("batch", "sheet").agg(
        F.sum((F.col("source") == "primary").cast("long")).alias("primary_rows"),
        F.sum((F.col("source") == "secondary").cast("long")).alias("secondary_rows"),
    )
    # Catalog worksheets paired with every batch name: a literal array of the
    # (few) batch names is exploded per worksheet instead of a cross join.
    names = F.array(*[F.lit(b) for b in batch_names]).cast("array<string>")
    catalog_sheets = (
        plan.catalog_sheets.select(F.explode(names).alias("batch"), "sheet")
    )
    grid = files.join(catalog_sheets, ["batch", "sheet"], "full")
    out = grid.join(counts, ["batch", "sheet"], "left").select(
        "batch",
        "sheet",
        F.coalesce("primary_ok", F.lit(False)).alias("primary_ok"),
        F.coalesce("secondary_ok", F.lit(False)).alias("secondary_ok"),
        F.coalesce("rejected_files", F.lit(0)).cast("long").alias("rejected_files"),
        F.coalesce("primary_rows", F.lit(0)).cast("long").alias("primary_rows"),
        F.coalesce("secondary_rows", F.lit(0)).cast("long").alias("secondary_rows"),
    )
    status = (
        F.when(F.col("primary_ok") & F.col("secondary_ok"), "merged")
        .when(F.col("primary_ok"), "primary_only")
        .when(F.col("secondary_ok"), "secondary_ignored")
        .when(F.col("rejected_files") > 0, "rejected")
        .otherwise("no_feed")
    )
    return out.withColumn("status", status)


def refresh_control_totals(plan: Prepared, inserted: DataFrame, drop_files: DataFrame) -> DataFrame:
    """Per batch: files counted and rejected, rows quarantined, updated and inserted."""
    batches = drop_files.select("batch").distinct()
    counted = plan.files.groupBy("batch").agg(F.count("*").alias("counted_files"))
    rejected = (
        plan.checked.where(F.size("reasons") > 0).groupBy("batch").agg(F.countDistinct("file_id").alias("rejected_files"))
    )
    quarantined = plan.quarantined.groupBy("batch").agg(F.count("*").alias("quarantined_rows"))
    updates = plan.enriched.groupBy("batch").agg(F.count("*").alias("update_rows"))
    ins = inserted.groupBy("batch").agg(
        F.count("*").alias("inserted_rows"),
        F.sum(F.col("search_volume").isNull().cast("long")).alias("null_volumes"),
        F.sum("search_volume").alias("inserted_volume"),
    )
    out = batches
    for part in (counted, rejected, quarantined, updates, ins):
        out = out.join(part, "batch", "left")
    cols = ["counted_files", "rejected_files", "quarantined_rows", "update_rows", "inserted_rows", "null_volumes", "inserted_volume"]
    return out.select("batch", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def translation_clusters(catalog: DataFrame) -> DataFrame:
    """Catalog keywords of all languages linked through shared English translations.

    Each catalog row with a keyword and a translation links the two lower-cased
    texts; clusters are the connected components, named by their smallest node.
    """
    from kwledger.operators.graph import connected_components

    links = catalog.where(
        F.col("keywords").isNotNull()
        & F.col("en_translations").isNotNull()
        & (F.col("en_translations") != S.PLACEHOLDER)
    ).select(fold_keyword("keywords").alias("u"), fold_keyword("en_translations").alias("v"))
    nodes = links.select(F.col("u").alias("node")).unionByName(links.select(F.col("v").alias("node")))
    labels = connected_components(nodes, links)
    sizes = labels.groupBy("cluster").agg(F.count("*").alias("size"))
    return labels.join(sizes, "cluster").select("node", "cluster", "size")


def feed_volume_reconciliation(plan: Prepared) -> DataFrame:
    """Per batch and sheet: where the merged volume goes.

    merged_volume splits exactly into matched_volume (keywords the catalog
    tracks, which reach the update rows) and orphan_volume (keywords the
    refresh drops); from_secondary counts merged keywords the secondary feed
    supplied.
    """
    keys = [*plan.unit, "sheet"]
    orphans = orphan_feed_keywords(plan).select(*keys, "keywords").withColumn("orphan", F.lit(True))
    cond = F.col("keywords").eqNullSafe(F.col("o_keywords"))
    for c in keys:
        cond = cond & (F.col(c) == F.col(f"o_{c}"))
    tagged = plan.merged.join(
        orphans.select(*[F.col(c).alias(f"o_{c}") for c in keys], F.col("keywords").alias("o_keywords"), "orphan"),
        cond,
        "left",
    )
    is_orphan = F.coalesce(F.col("orphan"), F.lit(False))
    return tagged.groupBy(*keys).agg(
        F.count("*").alias("merged_keywords"),
        F.sum((F.col("source") == "secondary").cast("long")).alias("from_secondary"),
        F.coalesce(F.sum("search_volume"), F.lit(0)).cast("long").alias("merged_volume"),
        F.coalesce(F.sum(F.when(~is_orphan, F.col("search_volume"))), F.lit(0)).cast("long").alias("matched_volume"),
        F.coalesce(F.sum(F.when(is_orphan, F.col("search_volume"))), F.lit(0)).cast("long").alias("orphan_volume"),
    )
