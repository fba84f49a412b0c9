"""Estimates learned from the master and the catalog.

All three are expressed with grouped aggregates, windows and equi-joins, so
the learning runs distributed and JVM-side:

- a least-squares trend level per keyword series forecasts next month's volume;
- blank volumes are filled by interpolation along the series, else from the
  same keyword's figures at other banks, else from its keyword group;
- a multinomial naive Bayes over keyword tokens suggests a keyword group for
  feed keywords the catalog lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kwledger import schema as S
from kwledger.functions import fold_keyword, month_index, pack, unpack

_IDX = "_idx"


def _index_to_date(idx: F.Column) -> F.Column:
    return F.make_date((F.floor(idx / 12)).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1))


def forecast_next_month(
    master: DataFrame, half_life: float = 12.0, damping: float = 0.0, retired_after: int = 3, months: DataFrame | None = None
) -> DataFrame:
    """Forecast each series' volume for the month after the master's latest month.

    Fits volume = a + b * x by least squares over all recorded volumes, x being
    the months before the latest one. A volume's weight halves every `half_life`
    months. The forecast is a + damping * b, floored at zero; with fewer than
    three points it is their weighted mean. A series without a row in the last
    `retired_after` months is marked retired and gets no forecast. `months` can
    name a cheaper table with the master's months, such as the history it is imported from.
    """
    index = month_index(F.col("year"), F.col("month"))
    rows = master.select(pack(S.SERIES).alias("_series"), "search_volume", index.alias(_IDX)).where(F.col(_IDX).isNotNull())
    latest = (master if months is None else months).agg(F.max(index)).first()[0]
    y = F.col("search_volume").cast("double")
    x = F.when(y.isNotNull(), (F.col(_IDX) - F.lit(latest)).cast("double"))
    w = F.pow(F.lit(0.5), -x / half_life)
    stats = rows.groupBy("_series").agg(
        F.max(_IDX).alias("last_idx"),
        F.count(y).alias("n"),
        F.sum(w).alias("sw"),
        F.sum(w * x).alias("sx"),
        F.sum(w * y).alias("sy"),
        F.sum(w * x * x).alias("sxx"),
        F.sum(w * x * y).alias("sxy"),
    )
    n, sw, sx, sy, sxx, sxy = (F.col(c) for c in ("n", "sw", "sx", "sy", "sxx", "sxy"))
    spread = sw * sxx - sx * sx
    # Points of one month have no trend; rounding can leave them a tiny spread.
    slope = F.when((n >= 3) & (spread > 1e-9 * sw * sxx), (sw * sxy - sx * sy) / spread).otherwise(F.lit(0.0))
    level = F.try_divide(sy - slope * sx, sw)
    retired = F.col("last_idx") <= F.lit(latest) - retired_after
    method = (
        F.when(retired, "retired").when(n >= 3, "linear_trend_level").when(n > 0, "recent_mean").otherwise("no_history")
    )
    return stats.select(
        *unpack("_series", S.SERIES),
        _index_to_date(F.col("last_idx")).alias("last_month"),
        _index_to_date(F.lit(latest) + 1).alias("forecast_month"),
        F.when(~retired & (n > 0), F.greatest(level + F.lit(damping) * slope, F.lit(0.0))).alias("forecast_volume"),
        n.cast("int").alias("history_months"),
        method.alias("method"),
    )


def impute_missing_volumes(master: DataFrame) -> DataFrame:
    """Estimate every blank volume of the master.

    Order of evidence: linear interpolation between the series' nearest
    recorded months before and after; the nearest recorded month on one side;
    the median of the same keyword at other banks of the market that month;
    the median of its keyword group in the market that month.
    """
    # The months of a series meet by a 128-bit hash, so that only blank rows carry their descriptions through the shuffle.
    rows = master.select(
        F.unhex(F.md5(pack(S.SERIES))).alias("_series"),
        month_index(F.col("year"), F.col("month")).alias(_IDX),
        "search_volume",
        F.when(F.col("search_volume").isNull(), F.struct(*S.KEY, "date")).alias("blank"),
    )
    dated = F.col(_IDX).isNotNull()
    w = Window.partitionBy("_series").orderBy(F.col(_IDX))
    point = F.when(dated & F.col("search_volume").isNotNull(), F.struct(F.col(_IDX).alias("i"), F.col("search_volume").alias("v")))
    rows = rows.withColumn(
        "before", F.last(point, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn("after", F.first(point, ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing)))

    period = ["country", "year", "month"]
    known = master.where(F.col("search_volume").isNotNull())
    same_kw = known.groupBy(
        *[F.col(c).alias(f"k_{c}") for c in period], fold_keyword("keywords").alias("k_kw")
    ).agg(F.percentile_approx("search_volume", 0.5).alias("kw_median"))
    same_group = known.groupBy(
        *[F.col(c).alias(f"g_{c}") for c in period + ["keywords_grouping"]]
    ).agg(F.percentile_approx("search_volume", 0.5).alias("group_median"))
    blanks = (
        rows.where(F.col("search_volume").isNull())
        .select("blank.*", _IDX, "before", "after")
        .withColumn("kw", fold_keyword("keywords"))
    )
    kw_cond = F.lit(True)
    for c in period + ["kw"]:
        kw_cond = kw_cond & F.col(c).eqNullSafe(F.col(f"k_{c}"))
    g_cond = F.lit(True)
    for c in period + ["keywords_grouping"]:
        g_cond = g_cond & F.col(c).eqNullSafe(F.col(f"g_{c}"))
    joined = blanks.join(same_kw, kw_cond, "left").join(same_group, g_cond, "left")

    b, a = F.col("before"), F.col("after")
    # A month recorded under two spellings can stand on both sides of the row, at no distance.
    apart = F.greatest(a["i"] - b["i"], F.lit(1))
    interp = b["v"] + (a["v"] - b["v"]) * (F.col(_IDX) - b["i"]) / apart
    value = (
        F.when(dated & b.isNotNull() & a.isNotNull(), interp)
        .when(dated & b.isNotNull(), b["v"])
        .when(dated & a.isNotNull(), a["v"])
        .when(F.col("kw_median").isNotNull(), F.col("kw_median"))
        .otherwise(F.col("group_median"))
    )
    method = (
        F.when(dated & b.isNotNull() & a.isNotNull(), "interpolated")
        .when(dated & b.isNotNull(), "carried_forward")
        .when(dated & a.isNotNull(), "carried_back")
        .when(F.col("kw_median").isNotNull(), "same_keyword_in_market")
        .when(F.col("group_median").isNotNull(), "keyword_group_in_market")
        .otherwise("no_evidence")
    )
    return joined.select(
        *S.KEY,
        "date",
        F.round(value).cast("long").alias("imputed_volume"),
        method.alias("method"),
    )


_TOKEN_SPLIT = r"[^\p{L}\p{N}]+"
# Derived features added to a keyword's tokens: it names a bank (a token of
# exactly one bank's name), or it has a token seen at most RARE_COUNT times.
BRAND_FEATURE = "\u0001brand"
RARE_FEATURE = "\u0001rare"
RARE_COUNT = 2


def _tokens(text: F.Column) -> F.Column:
    return F.filter(F.split(F.lower(text), _TOKEN_SPLIT), lambda t: t != "")


def _token_set(text: F.Column) -> F.Column:
    """Order-free form of a keyword: its distinct tokens, sorted, space-joined."""
    return F.array_join(F.array_sort(F.array_distinct(_tokens(text))), " ")


def _features(docs: DataFrame, ids: list[str], token_totals: DataFrame, brand_tokens: DataFrame) -> DataFrame:
    """(ids, feature) pairs: each token, plus the brand and rare markers."""
    tokens = docs.select(*ids, F.explode(_tokens(F.col("keywords"))).alias("token"))
    tagged = tokens.join(token_totals, "token", "left").join(brand_tokens, "token", "left")
    return (
        tagged.select(*ids, F.col("token").alias("feature"))
        .unionByName(
            tagged.where(F.coalesce(F.col("total"), F.lit(0)) <= RARE_COUNT).select(
                *ids, F.lit(RARE_FEATURE).alias("feature")
            )
        )
        .unionByName(tagged.where(F.col("is_brand")).select(*ids, F.lit(BRAND_FEATURE).alias("feature")))
    )


def train_grouping_model(catalog: DataFrame) -> dict:
    """Feature statistics of a multinomial naive Bayes keyword-group classifier.

    Training rows are catalog rows with a keyword and a group. Features are
    the keyword's tokens plus two markers (names a bank; has a rare token).
    Returns lazy frames: per (feature, group) counts, per group feature totals
    and row counts with the vocabulary size, each sheet's most frequent group,
    and the token tables the features of new keywords are computed with.
    """
    train = catalog.where(F.col("keywords").isNotNull() & F.col("keywords_grouping").isNotNull()).select(
        "sheet", "row_no", "keywords", F.col("keywords_grouping").alias("grouping")
    )
    token_totals = (
        train.select(F.explode(_tokens(F.col("keywords"))).alias("token")).groupBy("token").agg(F.count("*").alias("total"))
    )
    bank_tokens = catalog.where(F.col("bank").isNotNull()).select(
        "bank", F.explode(_tokens(F.col("bank"))).alias("token")
    )
    brand_tokens = (
        bank_tokens.groupBy("token")
        .agg(F.countDistinct("bank").alias("banks"))
        .where(F.col("banks") == 1)
        .select("token", F.lit(True).alias("is_brand"))
    )
    feats = _features(train, ["sheet", "row_no"], token_totals, brand_tokens).join(
        train.select("sheet", "row_no", "grouping"), ["sheet", "row_no"]
    )
    feature_counts = feats.groupBy("feature", "grouping").agg(F.count("*").alias("c"))
    per_group = feats.groupBy("grouping").agg(F.count("*").alias("feature_total"))
    docs = train.groupBy("grouping").agg(F.count("*").alias("docs"))
    # Two scalars of the model, fetched as numbers rather than joined as
    # one-row tables.
    vocab = feats.select(F.countDistinct("feature")).first()[0]
    docs_total = train.count()
    per_sheet = train.groupBy("sheet", "grouping").agg(F.count("*").alias("n"))
    w = Window.partitionBy("sheet").orderBy(F.col("n").desc(), F.col("grouping").asc())
    sheet_default = per_sheet.withColumn("r", F.row_number().over(w)).where("r = 1").select(
        "sheet", F.col("grouping").alias("sheet_grouping")
    )
    by_token_set = (
        train.groupBy(_token_set(F.col("keywords")).alias("token_set"), "grouping")
        .agg(F.count("*").alias("n"))
        .groupBy("token_set")
        .agg(F.max(F.struct("n", "grouping")).alias("top"))
        .select("token_set", F.col("top.grouping").alias("known_grouping"))
    )
    return {
        "known": by_token_set,
        "feature_counts": feature_counts,
        "groups": docs.join(per_group, "grouping").select(
            "*", F.lit(vocab).alias("vocab"), F.lit(docs_total).alias("docs_total")
        ),
        "sheet_default": sheet_default,
        "token_totals": token_totals,
        "brand_tokens": brand_tokens,
    }


def suggest_grouping(model: dict, items: DataFrame) -> DataFrame:
    """Suggest a group for each (sheet, keywords) of `items`.

    A keyword whose token set (order and case ignored) was seen in training
    takes that set's most frequent group. Otherwise naive Bayes scores only
    groups sharing a feature with the keyword (an equi-join on the feature, no
    pairing with every group); keywords with no known feature, and null
    keywords, get their sheet's most frequent catalog group.
    """
    docs = items.select("sheet", "keywords").distinct()
    ids = ["sheet", "keywords"]
    feats = _features(docs, ids, model["token_totals"], model["brand_tokens"])
    sizes = feats.groupBy(*ids).agg(F.count("*").alias("n_features"))
    hits = feats.groupBy(*ids, "feature").agg(F.count("*").alias("k")).join(model["feature_counts"], "feature")
    scored = (
        hits.groupBy(*ids, "grouping")
        .agg(F.sum(F.col("k") * F.log(F.col("c") + 1)).alias("matched"))
        .join(sizes, ids)
        .join(model["groups"], "grouping")
        .withColumn(
            "score",
            F.log(F.col("docs") / F.col("docs_total"))
            + F.col("matched")
            - F.col("n_features") * F.log(F.col("feature_total") + F.col("vocab")),
        )
    )
    best = scored.groupBy(F.col("sheet").alias("b_sheet"), F.col("keywords").alias("b_keywords")).agg(
        F.max(F.struct("score", F.col("grouping"))).alias("best")
    )
    key = (F.col("sheet") == F.col("b_sheet")) & F.col("keywords").eqNullSafe(F.col("b_keywords"))
    out = docs.join(best, key, "left").select("sheet", "keywords", F.col("best.grouping").alias("g"))
    out = out.withColumn("token_set", _token_set(F.col("keywords"))).join(model["known"], "token_set", "left")
    return out.join(model["sheet_default"], "sheet", "left").select(
        "sheet", "keywords", F.coalesce("known_grouping", "g", "sheet_grouping").alias("suggested_grouping")
    )
