"""Analytics over the master: totals, shares, rankings and monthly series.

Every function takes the master as the import gives it (one row per key) and
returns a lazy DataFrame. Month order is calendar order: a month's index is
year * 12 + month number, so range windows over that index reach exactly the
previous month, the same month a year back, or a trailing span, however the
series is spaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kwledger import schema as S
from kwledger.functions import fold_keyword, month_index, month_number, month_start, pack, unpack

_IDX = "_month_idx"
# A series' eleven descriptions as one text, so that its months meet in a shuffle of short rows.
_SERIES = "_series"


def _with_index(master: DataFrame) -> DataFrame:
    return master.withColumn(_IDX, month_index(F.col("year"), F.col("month")))


def _index_to_date(idx: F.Column) -> F.Column:
    return F.make_date((F.floor(idx / 12)).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1))


def _by_series(master: DataFrame) -> DataFrame:
    """Months and volumes of the master beside their packed series."""
    return _with_index(master).select(pack(S.SERIES).alias(_SERIES), "year", "month", "search_volume", _IDX)


def _series_window() -> Window:
    return Window.partitionBy(_SERIES).orderBy(F.col(_IDX))


def volume_by_bank_month(master: DataFrame) -> DataFrame:
    """Total recorded volume, rows and blank rows per market, bank and month."""
    return master.groupBy("country", "bank", "year", "month").agg(
        F.sum("search_volume").alias("total_volume"),
        F.count("*").alias("keyword_rows"),
        F.sum(F.col("search_volume").isNull().cast("long")).alias("null_volume_rows"),
    )


def year_to_date_by_bank(master: DataFrame) -> DataFrame:
    """Monthly and year-to-date volume per market and bank."""
    monthly = master.groupBy("country", "bank", "year", "month").agg(
        F.coalesce(F.sum("search_volume"), F.lit(0)).cast("long").alias("month_volume")
    )
    w = (
        Window.partitionBy("country", "bank", "year")
        .orderBy(month_number(F.col("month")))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.withColumn("ytd_volume", F.sum("month_volume").over(w).cast("long"))


def master_period_counts(master: DataFrame) -> DataFrame:
    """Control totals per month: rows, blank volumes, total volume, markets, blank dates."""
    return master.groupBy("year", "month").agg(
        F.count("*").alias("rows"),
        F.sum(F.col("search_volume").isNull().cast("long")).alias("null_volumes"),
        F.sum("search_volume").alias("total_volume"),
        F.countDistinct("country").alias("distinct_countries"),
        F.sum(F.col("date").isNull().cast("long")).alias("null_dates"),
    )


def series_gaps(master: DataFrame) -> DataFrame:
    """Series with months missing between their first and last recorded month."""
    idx = F.col(_IDX)
    return (
        _by_series(master)
        .groupBy(_SERIES)
        .agg(F.min(idx).alias("lo"), F.max(idx).alias("hi"), F.countDistinct(idx).alias("present"))
        .withColumn("months_missing", (F.col("hi") - F.col("lo") + 1 - F.col("present")).cast("int"))
        .where(F.col("months_missing") > 0)
        .select(
            *unpack(_SERIES, S.SERIES),
            _index_to_date(F.col("lo")).alias("first_month"),
            _index_to_date(F.col("hi")).alias("last_month"),
            F.col("present").cast("int").alias("months_present"),
            "months_missing",
        )
    )


def keyword_first_seen(master: DataFrame) -> DataFrame:
    """First month each keyword was tracked in each market, and first month with a volume."""
    start = month_start(F.col("year"), F.col("month"))
    return (
        master.where(F.col("keywords").isNotNull())
        .groupBy("country", fold_keyword("keywords").alias("keyword"))
        .agg(
            F.min(start).alias("first_month"),
            F.min(F.when(F.col("search_volume").isNotNull(), start)).alias("first_volume_month"),
        )
    )


def _previous(offset_from: int, offset_to: int) -> Window:
    return _series_window().rangeBetween(offset_from, offset_to)


def _previous_month_volume() -> F.Column:
    """Volume of the series' row in the calendar month before (none for rows without a month).

    Range frames treat null order keys as peers, so rows without a calendar
    month are excluded explicitly.
    """
    prev = F.max(F.struct(F.col(_IDX), F.col("search_volume"))).over(_previous(-1, -1))
    return F.when(F.col(_IDX).isNotNull(), prev["search_volume"])


def volume_spikes(master: DataFrame, factor: int = 3, floor: int = 10) -> DataFrame:
    """Keyword-months whose volume reached `factor` times the previous month's (at least `floor`)."""
    df = _by_series(master).withColumn("prev_volume", _previous_month_volume())
    return df.where(
        (F.col("prev_volume") >= floor) & (F.col("search_volume") >= F.col("prev_volume") * factor)
    ).select(
        *unpack(_SERIES, S.SERIES),
        "year",
        "month",
        "search_volume",
        "prev_volume",
        (F.col("search_volume") / F.col("prev_volume")).cast("double").alias("ratio"),
    )


def _change_columns(df: DataFrame, prev_col: str) -> DataFrame:
    change = F.col("search_volume") - F.col(prev_col)
    pct = F.when(F.col(prev_col) != 0, change / F.col(prev_col))
    return df.withColumn("change", change).withColumn("pct_change", pct.cast("double"))


def keyword_month_over_month(master: DataFrame) -> DataFrame:
    """Each series' volume against the calendar month before."""
    df = _by_series(master).withColumn("prev_volume", _previous_month_volume())
    return _change_columns(df, "prev_volume").select(
        *unpack(_SERIES, S.SERIES), "year", "month", "search_volume", "prev_volume", "change", "pct_change"
    )


def keyword_year_over_year(master: DataFrame) -> DataFrame:
    """Each series' volume against the same month name a year earlier."""
    w = Window.partitionBy(_SERIES, "month").orderBy("year").rangeBetween(-1, -1)
    prev = F.max(F.struct(F.col("year"), F.col("search_volume"))).over(w)
    dated = F.col("year").isNotNull() & F.col("month").isNotNull()
    df = _by_series(master).withColumn("prev_year_volume", F.when(dated, prev["search_volume"]))
    return _change_columns(df, "prev_year_volume").select(
        *unpack(_SERIES, S.SERIES), "year", "month", "search_volume", "prev_year_volume", "change", "pct_change"
    )


def rolling_three_month_volume(master: DataFrame) -> DataFrame:
    """Trailing three-calendar-month mean of each series' non-null volumes."""
    w = _previous(-2, 0)
    dated = F.col(_IDX).isNotNull()
    used = F.size(F.collect_set(F.when(F.col("search_volume").isNotNull(), F.col(_IDX))).over(w))
    months = _by_series(master).select(
        _SERIES,
        "year",
        "month",
        F.when(dated, F.avg("search_volume").over(w)).cast("double").alias("avg_volume"),
        F.when(dated, used).otherwise(F.lit(0)).cast("int").alias("months_used"),
    )
    return months.select(*unpack(_SERIES, S.SERIES), "year", "month", "avg_volume", "months_used")


def _keyword_volumes(master: DataFrame, group: list[str]) -> DataFrame:
    """Largest non-null volume per group and lower-cased keyword."""
    return (
        master.where(F.col("keywords").isNotNull())
        .groupBy(*group, fold_keyword("keywords").alias("keyword"))
        .agg(F.max("search_volume").alias("volume"))
    )


def country_month_volume(master: DataFrame) -> DataFrame:
    """Volume per market and month counting each keyword once, at its largest figure."""
    group = ["country", "language", "year", "month"]
    return (
        _keyword_volumes(master, group)
        .groupBy(*group)
        .agg(F.count("*").alias("distinct_keywords"), F.sum("volume").alias("total_volume"))
    )


def top_keywords_by_country(master: DataFrame, k: int = 10) -> DataFrame:
    """The k most searched keywords per market and month (ties by keyword)."""
    group = ["country", "year", "month"]
    w = Window.partitionBy(*group).orderBy(F.col("volume").desc(), F.col("keyword").asc())
    return (
        _keyword_volumes(master, group)
        .where(F.col("volume").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*group, F.col("rank").cast("int"), "keyword", "volume")
    )


def keyword_rank_within_bank(master: DataFrame) -> DataFrame:
    """Rank of each keyword's volume within its market, bank and month (ties share a rank).

    The rank is 1 + the number of rows with a strictly greater volume. It is
    computed over distinct volumes per group and joined back, so a very large
    bank-month never has to be sorted row by row in one task.
    """
    group = ["country", "bank", "year", "month"]
    rows = master.where(F.col("search_volume").isNotNull())
    per_volume = rows.groupBy(*group, "search_volume").agg(F.count("*").alias("n"))
    w = (
        Window.partitionBy(*group)
        .orderBy(F.col("search_volume").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = per_volume.withColumn("rank", (F.coalesce(F.sum("n").over(w), F.lit(0)) + 1).cast("int")).drop("n")
    cond = F.col("search_volume") == F.col("r_search_volume")
    for c in group:
        cond = cond & F.col(c).eqNullSafe(F.col(f"r_{c}"))
    r = ranks.select(*[F.col(c).alias(f"r_{c}") for c in group + ["search_volume"]], "rank")
    # The ranks of a part are looked up in a hash table, so that the long rows need no sorting.
    return rows.join(r.hint("shuffle_hash"), cond).select(*S.KEY, "search_volume", "rank")


def bank_share_of_search(master: DataFrame) -> DataFrame:
    """Each bank's share of tracked volume in its market and month."""
    per_bank = master.groupBy("country", "year", "month", "bank").agg(
        F.coalesce(F.sum("search_volume"), F.lit(0)).cast("long").alias("bank_volume")
    )
    market = F.sum("bank_volume").over(Window.partitionBy("country", "year", "month"))
    return per_bank.withColumn("market_volume", market.cast("long")).withColumn(
        "share",
        F.when(F.col("market_volume") != 0, F.col("bank_volume") / F.col("market_volume")).cast("double"),
    )


def segment_rollup(master: DataFrame) -> DataFrame:
    """Volume rolled up from bank to segment to market to all markets, per month."""
    grouped = master.rollup("year", "month", "country", "segment", "bank").agg(
        F.sum("search_volume").alias("total_volume"),
        F.count("*").alias("rows"),
        F.grouping("year").alias("gy"),
        F.grouping("month").alias("gm"),
        F.grouping("country").alias("gc"),
        F.grouping("segment").alias("gs"),
        F.grouping("bank").alias("gb"),
    )
    level = (3 - F.col("gc") - F.col("gs") - F.col("gb")).cast("int")
    return grouped.where((F.col("gy") == 0) & (F.col("gm") == 0)).select(
        "year", "month", level.alias("level"), "country", "segment", "bank", "total_volume", "rows"
    )


def keyword_year_pivot(master: DataFrame, year: int) -> DataFrame:
    """One row per series with a row in `year`, twelve month columns of volume."""
    month_lower = F.lower(F.col("month"))
    cols = [
        F.max(F.when(month_lower == m.lower(), F.col("search_volume"))).alias(m.lower()) for m in S.MONTHS
    ]
    volumes = _by_series(master.where(F.col("year") == year)).groupBy(_SERIES, "year").agg(*cols)
    return volumes.select(*unpack(_SERIES, S.SERIES), "year", *[m.lower() for m in S.MONTHS])


def keyword_search(master: DataFrame, term: str) -> DataFrame:
    """Master rows whose keyword contains `term`, ignoring case only."""
    return master.where(F.lower(F.col("keywords")).contains(F.lower(F.lit(term))))


def cross_market_keywords(master: DataFrame) -> DataFrame:
    """Keywords tracked in two or more markets."""
    return (
        master.where(F.col("keywords").isNotNull() & F.col("country").isNotNull())
        .groupBy(fold_keyword("keywords").alias("keyword"))
        .agg(F.array_sort(F.collect_set("country")).alias("countries"), F.sum("search_volume").alias("total_volume"))
        .withColumn("country_count", F.size("countries").cast("int"))
        .where(F.col("country_count") >= 2)
        .select("keyword", "countries", "country_count", "total_volume")
    )


def descriptor_drift(master: DataFrame) -> DataFrame:
    """Keywords whose other descriptive columns took several values over time."""
    tracked = ["bank", "keywords", "country", "language"]
    others = [c for c in S.SERIES if c not in tracked]
    return (
        _with_index(master)
        .select(pack(tracked).alias("_tracked"), pack(others).alias("_others"), _IDX)
        .groupBy("_tracked")
        .agg(
            F.countDistinct("_others").cast("int").alias("variants"),
            F.count("*").alias("rows"),
            F.min(_IDX).alias("lo"),
            F.max(_IDX).alias("hi"),
        )
        .where(F.col("variants") > 1)
        .select(
            *unpack("_tracked", tracked),
            "variants",
            "rows",
            _index_to_date(F.col("lo")).alias("first_month"),
            _index_to_date(F.col("hi")).alias("last_month"),
        )
    )


def history_duplicate_keys(history: DataFrame) -> DataFrame:
    """Keys recorded more than once in the raw history, and the row the import keeps."""
    return (
        history.groupBy(*S.KEY)
        .agg(
            F.count("*").alias("row_count"),
            (F.countDistinct("search_volume") + F.max(F.col("search_volume").isNull()).cast("int"))
            .cast("int")
            .alias("distinct_volumes"),
            F.max(F.struct("row_no", "search_volume")).alias("kept"),
        )
        .where(F.col("row_count") >= 2)
        .select(
            *S.KEY,
            "row_count",
            "distinct_volumes",
            F.col("kept.row_no").alias("kept_row_no"),
            F.col("kept.search_volume").alias("kept_volume"),
        )
    )


def history_case_split_keys(history: DataFrame) -> DataFrame:
    """Keywords recorded under several case spellings in the raw history."""
    return (
        history.where(F.col("keywords").isNotNull())
        .groupBy("bank", "country", "language", fold_keyword("keywords").alias("keyword"))
        .agg(F.array_sort(F.collect_set("keywords")).alias("variants"), F.count("*").alias("rows"))
        .where(F.size("variants") >= 2)
    )


def approx_distinct_keywords(master: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keywords per market and month."""
    return (
        master.where(F.col("keywords").isNotNull())
        .groupBy("country", "year", "month")
        .agg(F.approx_count_distinct(fold_keyword("keywords"), rsd).cast("double").alias("estimate"))
    )


def approx_volume_quantiles(master: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of volumes per market."""
    q = F.percentile_approx("search_volume", [0.5, 0.9, 0.99], accuracy)
    return (
        master.where(F.col("search_volume").isNotNull())
        .groupBy("country")
        .agg(q.alias("q"))
        .select(
            "country",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def heavy_keywords(master: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keywords carrying at least `min_share` of their market's total volume.

    Shares are counted exactly: a two-level aggregation with map-side partial
    sums costs no more than a sketch here and has no error.
    """
    rows = master.where(F.col("keywords").isNotNull() & F.col("search_volume").isNotNull())
    per_kw = rows.groupBy("country", fold_keyword("keywords").alias("keyword")).agg(
        F.sum("search_volume").alias("v")
    )
    totals = per_kw.groupBy(F.col("country").alias("t_country")).agg(F.sum("v").alias("total"))
    return (
        per_kw.join(totals, F.col("country").eqNullSafe(F.col("t_country")))
        .withColumn("share", F.try_divide("v", "total").cast("double"))  # null in a market without any volume
        .where(F.col("share") >= min_share)
        .select("country", "keyword", "share")
    )


def sample_master(master: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """Bernoulli sample: every row independently with probability `fraction`."""
    return master.sample(withReplacement=False, fraction=fraction, seed=seed)


def keyword_grouping_volume(master: DataFrame) -> DataFrame:
    """Volume per market, keyword group and month, each keyword once at its largest figure."""
    group = ["country", "keywords_grouping", "year", "month"]
    per_keyword = (
        _keyword_volumes(master, group)
        .groupBy(*group)
        .agg(F.count("*").alias("distinct_keywords"), F.sum("volume").alias("total_volume"))
    )
    banks = (
        master.where(F.col("keywords").isNotNull())
        .groupBy(*[F.col(c).alias(f"b_{c}") for c in group])
        .agg(F.countDistinct("bank").alias("banks"))
    )
    cond = None
    for c in group:
        term = F.col(c).eqNullSafe(F.col(f"b_{c}"))
        cond = term if cond is None else cond & term
    return per_keyword.join(banks, cond).select(*group, "distinct_keywords", "total_volume", "banks")


def bank_volume_change(master: DataFrame) -> DataFrame:
    """Each bank's total volume per market and month against the calendar month before.

    prev_volume is null when the bank has no rows in that market the month
    before; change and pct_change follow (pct_change null when prev is 0).
    """
    per_bank = volume_by_bank_month(master).select("country", "bank", "year", "month", F.col("total_volume").alias("bank_volume"))
    idx = month_index(F.col("year"), F.col("month"))
    w = Window.partitionBy("country", "bank").orderBy(idx).rangeBetween(-1, -1)
    prev = F.max(F.struct(idx, F.col("bank_volume"))).over(w)
    df = per_bank.withColumn("prev_volume", F.when(idx.isNotNull(), prev["bank_volume"]))
    change = F.col("bank_volume") - F.col("prev_volume")
    return df.withColumn("change", change).withColumn(
        "pct_change", F.when(F.col("prev_volume") != 0, change / F.col("prev_volume")).cast("double")
    )


def demand_index(master: DataFrame) -> DataFrame:
    """Search demand per bank and market, chained over keywords with a volume in both neighbouring months.

    The index starts at 100, follows the summed volume of those keywords from month to month, and starts
    again at 100 where a month has no such keyword or no volume to compare. A keyword's volume is its largest of the month.
    """
    group = ["bank", "country", "language"]
    volumes = (
        _with_index(master)
        .where(F.col("keywords").isNotNull() & F.col(_IDX).isNotNull() & F.col("search_volume").isNotNull())
        .groupBy(*group, fold_keyword("keywords").alias("keywords"), _IDX)
        .agg(F.max("search_volume").alias("volume"))
    )
    before = F.max("volume").over(Window.partitionBy(*group, "keywords").orderBy(_IDX).rangeBetween(-1, -1))
    months = (
        volumes.withColumn("before", before)
        .groupBy(*group, _IDX)
        .agg(
            F.count("before").alias("matched_keywords"),
            F.sum(F.when(F.col("before").isNotNull(), F.col("volume"))).alias("now"),
            F.sum("before").alias("then"),
        )
        .withColumn("change", F.when((F.col("now") > 0) & (F.col("then") > 0), F.col("now") / F.col("then")))
    )
    order = Window.partitionBy(*group).orderBy(_IDX)
    chain = Window.partitionBy(*group, "start").orderBy(_IDX).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("start", F.count_if(F.col("change").isNull()).over(order)).select(
        *group,
        _index_to_date(F.col(_IDX)).alias("month"),
        "matched_keywords",
        "change",
        (F.product(F.coalesce("change", F.lit(1.0))).over(chain) * 100).alias("demand_index"),
    )
