"""Reference SQL (DuckDB dialect) for the refresh and its reports.

These queries restate each job's result in plain SQL over views named after
the input tables (drop_files, feed_cells, catalog_cells, master_history). The
tests run them in DuckDB and compare with the Spark jobs. They take the
two-stage route of the original process (deduplicate, join, stack, deduplicate
again) rather than the jobs' single keep-last, so agreement is a real check.

DuckDB's lower() maps 'İ' to 'i' while full Unicode lower-casing gives 'i'
plus a combining dot, so the SQL spells that one mapping out. DuckDB's arg_max
skips null values, so "the last row's volume" wraps the value in a struct.
"""

# Full Unicode lower-casing of keyword text, in DuckDB.
_FOLD = "lower(replace({0}, 'İ', 'i̇'))"

_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

_KEY = (
    "bank, local_bank_name, segment, english_full_segment_name, local_full_segment_specific_name, "
    "bank_specific_name, keywords_grouping, en_translations, keywords, country, language, month, year"
)

# Counted files, file checks, decoded rows, manifest, merge, catalog and updates.
# {files_where} selects batches; {catalog} picks catalog_std or catalog_legacy.
_PIPELINE = """
WITH files AS (
  SELECT DISTINCT ON (file_id) file_id, path, {batch_expr} AS batch, feed,
         left(file_name, length(file_name) - 5) AS sheet, arrived_at
  FROM drop_files
  WHERE suffix(file_name, '.xlsx') AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '~$')
),
sel_files AS (SELECT * FROM files WHERE {files_where}),
kw_ws AS (SELECT DISTINCT file_id FROM feed_cells WHERE worksheet = 'Keywords'),
hdr AS (SELECT file_id, any_value(cells) AS header FROM feed_cells
        WHERE worksheet_index = 0 AND row_no = 1 GROUP BY file_id),
cat_sheets AS (SELECT DISTINCT worksheet AS sheet FROM catalog_cells),
checked AS (
  SELECT f.*, h.header, coalesce(len(h.header), 0) AS width,
         k.file_id IS NOT NULL AS has_kw, c.sheet IS NOT NULL AS in_cat
  FROM sel_files f LEFT JOIN hdr h USING (file_id) LEFT JOIN kw_ws k USING (file_id)
  LEFT JOIN cat_sheets c USING (sheet)
),
reasons AS (
  SELECT file_id, batch, feed, sheet, path, 'no_keywords_worksheet' AS reason FROM checked WHERE NOT has_kw
  UNION ALL
  SELECT file_id, batch, feed, sheet, path, 'too_few_columns' FROM checked
  WHERE width < CASE WHEN feed = 'primary' THEN 14 ELSE 5 END
  UNION ALL
  SELECT file_id, batch, feed, sheet, path, 'bad_period' FROM checked
  WHERE feed = 'primary' AND width >= 14 AND NOT (
        coalesce(list_position(MONTHS, lower(substr(header[14], 16, 3))) > 0, false)
    AND coalesce(regexp_full_match(substr(header[14], 20, 4), '[0-9]{{4}}'), false))
  UNION ALL
  SELECT file_id, batch, feed, sheet, path, 'sheet_not_in_catalog' FROM checked WHERE NOT in_cat
),
valid AS (SELECT * FROM checked WHERE file_id NOT IN (SELECT file_id FROM reasons)),
raw AS (
  SELECT DISTINCT ON (c.file_id, c.row_no) v.file_id, v.batch, v.feed, v.sheet, c.row_no,
         CASE WHEN v.feed = 'primary' THEN c.cells[1] ELSE c.cells[2] END AS keywords,
         CASE WHEN v.feed = 'primary' THEN c.cells[14] ELSE c.cells[5] END AS volume_text,
         CASE WHEN v.feed = 'primary' THEN v.header[14] ELSE v.header[5] END AS volume_header
  FROM feed_cells c JOIN valid v USING (file_id)
  WHERE c.worksheet_index = 0 AND c.row_no >= 2
),
parsed AS (
  SELECT *, trim(volume_text) AS t, TRY_CAST(trim(volume_text) AS DOUBLE) AS d FROM raw
),
classified AS (
  SELECT *, (t IS NULL OR t = '') AS blank,
         CASE WHEN regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
               AND d = floor(d) THEN CAST(d AS BIGINT) END AS vol
  FROM parsed
),
quarantined AS (
  SELECT file_id, batch, feed, sheet, row_no, keywords, volume_text FROM classified
  WHERE NOT blank AND vol IS NULL
),
feed_rows AS (
  SELECT batch, feed AS source, sheet, row_no, keywords, volume_header,
         CASE WHEN blank THEN NULL ELSE vol END AS search_volume
  FROM classified WHERE blank OR vol IS NOT NULL
),
manifest AS (
  SELECT batch, sheet, header[14] AS volume_header, substr(header[14], 16, 3) AS month,
         CAST(substr(header[14], 20, 4) AS BIGINT) AS year,
         make_date(CAST(substr(header[14], 20, 4) AS BIGINT),
                   list_position(MONTHS, lower(substr(header[14], 16, 3))), 1) AS date
  FROM valid WHERE feed = 'primary'
),
stacked AS (
  SELECT r.batch, r.sheet, FOLD_KEYWORDS AS keywords, r.search_volume, r.source, r.row_no,
         CASE WHEN r.source = 'secondary' THEN 1 ELSE 0 END AS priority
  FROM feed_rows r
  WHERE r.source = 'primary'
     OR EXISTS (SELECT 1 FROM manifest m WHERE m.batch = r.batch AND m.sheet = r.sheet)
),
merged AS (
  SELECT batch, sheet, keywords, search_volume, source FROM (
    SELECT *, row_number() OVER (PARTITION BY batch, sheet, keywords
                                 ORDER BY priority DESC, row_no DESC) AS rn
    FROM stacked) WHERE rn = 1
),
cat_hdr AS (SELECT worksheet AS sheet, any_value(cells) AS header FROM catalog_cells
            WHERE row_no = 1 GROUP BY worksheet),
cat_data AS (SELECT DISTINCT ON (worksheet, row_no) worksheet AS sheet, row_no, cells
             FROM catalog_cells WHERE row_no >= 2),
cat_raw AS (
  SELECT d.sheet, d.row_no, d.cells, h.header FROM cat_data d LEFT JOIN cat_hdr h USING (sheet)
),
catalog_std AS (
  SELECT sheet, row_no,
    CASE WHEN list_contains(header, 'Bank') THEN cells[list_position(header, 'Bank')] END AS bank,
    CASE WHEN list_contains(header, 'Local Bank Name') THEN cells[list_position(header, 'Local Bank Name')] ELSE '-' END AS local_bank_name,
    CASE WHEN list_contains(header, 'Segment') THEN cells[list_position(header, 'Segment')] END AS segment,
    CASE WHEN list_contains(header, 'English Full Segment Name') THEN cells[list_position(header, 'English Full Segment Name')] ELSE '-' END AS english_full_segment_name,
    CASE WHEN list_contains(header, 'Local Full Segment Specific Name') THEN cells[list_position(header, 'Local Full Segment Specific Name')] ELSE '-' END AS local_full_segment_specific_name,
    CASE WHEN list_contains(header, 'Bank Specific Name') THEN cells[list_position(header, 'Bank Specific Name')] ELSE '-' END AS bank_specific_name,
    CASE WHEN list_contains(header, 'Keywords Grouping') THEN cells[list_position(header, 'Keywords Grouping')] END AS keywords_grouping,
    CASE WHEN list_contains(header, 'EN Translations') THEN cells[list_position(header, 'EN Translations')] ELSE '-' END AS en_translations,
    CASE WHEN list_contains(header, 'Keywords') THEN cells[list_position(header, 'Keywords')] END AS keywords,
    CASE WHEN list_contains(header, 'Country') THEN cells[list_position(header, 'Country')] END AS country,
    CASE WHEN list_contains(header, 'Language') THEN cells[list_position(header, 'Language')] END AS language
  FROM cat_raw
),
catalog_legacy AS (
  SELECT s.* REPLACE (
    CASE WHEN list_contains(r.header, 'Local Full Segment Name') AND list_contains(r.header, 'Local Full Segment Specific Name')
         THEN r.cells[list_position(r.header, 'Local Full Segment Specific Name')] ELSE '-' END AS local_full_segment_specific_name,
    CASE WHEN list_contains(r.header, 'English Full Segment Specific Name') AND list_contains(r.header, 'English Full Segment Name')
         THEN r.cells[list_position(r.header, 'English Full Segment Name')] ELSE '-' END AS english_full_segment_name)
  FROM catalog_std s JOIN cat_raw r USING (sheet, row_no)
),
updates AS (
  SELECT m.batch, c.sheet, c.row_no, c.bank, c.local_bank_name, c.segment, c.english_full_segment_name,
         c.local_full_segment_specific_name, c.bank_specific_name, c.keywords_grouping, c.en_translations,
         FOLD_CATALOG AS keywords, c.country, c.language, m.month, m.year, m.date, v.search_volume
  FROM {catalog} c JOIN manifest m ON m.sheet = c.sheet
  LEFT JOIN merged v ON v.batch = m.batch AND v.sheet = c.sheet AND v.keywords IS NOT DISTINCT FROM FOLD_CATALOG
),
enriched AS (
  SELECT DISTINCT batch, sheet, KEY, date, search_volume FROM updates
),
imported AS (
  SELECT row_no, KEY, CAST(date AS DATE) AS date, search_volume, remarks FROM (
    SELECT *, row_number() OVER (PARTITION BY KEY ORDER BY row_no DESC) AS rn FROM master_history
  ) WHERE rn = 1
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY KEY ORDER BY batch ASC, sheet DESC, row_no DESC) AS rn
    FROM updates) WHERE rn = 1
),
inserted AS (
  SELECT w.* FROM winners w
  WHERE NOT EXISTS (SELECT 1 FROM imported i WHERE KEY_MATCH)
),
final_master AS (
  SELECT KEY, date, search_volume, remarks FROM imported
  UNION ALL
  SELECT KEY, date, search_volume, CAST(NULL AS VARCHAR) AS remarks FROM inserted
)
"""

_KEY_MATCH = " AND ".join(f"i.{c} IS NOT DISTINCT FROM w.{c}" for c in _KEY.split(", "))


def _pipeline(files_where: str = "true", catalog: str = "catalog_std", batch_expr: str = "batch") -> str:
    return (
        _PIPELINE.format(files_where=files_where, catalog=catalog, batch_expr=batch_expr)
        .replace("MONTHS", _MONTHS)
        .replace("FOLD_KEYWORDS", _FOLD.format("r.keywords"))
        .replace("FOLD_CATALOG", _FOLD.format("c.keywords"))
        .replace("KEY_MATCH", _KEY_MATCH)
        .replace("KEY", _KEY)
    )


_ALL = _pipeline()

LIST_FEED_FILES_SQL = _ALL + "SELECT file_id, path, batch, feed, sheet, arrived_at FROM files"
VALIDATE_INPUTS_SQL = _ALL + "SELECT * FROM reasons"
QUARANTINE_VOLUME_CELLS_SQL = _ALL + "SELECT * FROM quarantined"
FEED_ROWS_SQL = _ALL + "SELECT * FROM feed_rows"
BATCH_MANIFEST_SQL = _ALL + "SELECT * FROM manifest"
MERGE_FEEDS_SQL = _ALL + "SELECT * FROM merged"
CATALOG_ROWS_SQL = _ALL + "SELECT * FROM catalog_std"
CATALOG_ROWS_LEGACY_SQL = _ALL + "SELECT * FROM catalog_legacy"
ENRICH_CATALOG_SQL = _ALL + "SELECT * FROM enriched"
IMPORT_MASTER_SQL = _ALL + "SELECT * FROM imported"
BACKFILL_REFRESH_SQL = _ALL + "SELECT * FROM final_master"
REFRESH_NEW_ROWS_SQL = _ALL + _KEY.join(["SELECT ", ", date, search_volume, batch, sheet FROM inserted"])
MONTHLY_REFRESH_SQL = _pipeline("batch = '2026-12'") + "SELECT * FROM final_master"
MASTER_AFTER_BATCH_SQL = _pipeline("batch <= '2026-11'") + "SELECT * FROM final_master"
LEGACY_DEFAULTS_REFRESH_SQL = _pipeline(catalog="catalog_legacy") + "SELECT * FROM final_master"

# Daily deliveries: the UTC arrival day leads the batch name, so the run unit
# orders by day first and each day's files of a batch form their own unit.
INCREMENTAL_REFRESH_SQL = (
    _pipeline(batch_expr="strftime(timezone('UTC', arrived_at), '%Y-%m-%d') || '|' || batch")
    + "SELECT * FROM final_master"
)

# ---- files -------------------------------------------------------------------

SKIPPED_FILES_SQL = """
SELECT DISTINCT ON (file_id) file_id, batch, feed, path,
       CASE WHEN starts_with(file_name, '~$') THEN 'lock_file'
            WHEN starts_with(file_name, '.') THEN 'hidden_file'
            ELSE 'not_a_workbook' END AS reason
FROM drop_files
WHERE NOT (suffix(file_name, '.xlsx') AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '~$'))
"""

LATE_FILES_SQL = _ALL + """
, days AS (SELECT *, CAST(timezone('UTC', arrived_at) AS DATE) AS d FROM files)
SELECT file_id, batch, feed, sheet, arrived_at,
       CAST(d - min(d) OVER (PARTITION BY batch) AS INTEGER) AS days_late
FROM days QUALIFY days_late >= 1
"""

# ---- feed and catalog reports --------------------------------------------------

_CAT_KW = "(SELECT DISTINCT sheet, " + _FOLD.format("keywords") + " AS kw FROM catalog_std)"

ORPHAN_FEED_KEYWORDS_SQL = _ALL + f"""
SELECT m.* FROM merged m
WHERE m.sheet IN (SELECT sheet FROM catalog_std)
  AND NOT EXISTS (SELECT 1 FROM {_CAT_KW} c WHERE c.sheet = m.sheet AND c.kw IS NOT DISTINCT FROM m.keywords)
"""

MISSING_VOLUME_REPORT_SQL = _ALL + """
SELECT e.batch, e.sheet, e.bank, e.keywords,
       CASE WHEN EXISTS (SELECT 1 FROM merged m WHERE m.batch = e.batch AND m.sheet = e.sheet
                         AND m.keywords IS NOT DISTINCT FROM e.keywords AND m.search_volume IS NULL)
            THEN 'blank_volume' ELSE 'not_in_feeds' END AS reason,
       count(*) AS rows
FROM enriched e WHERE e.search_volume IS NULL
GROUP BY e.batch, e.sheet, e.bank, e.keywords
"""

SECONDARY_OVERRIDES_SQL = _ALL + f"""
, r AS (SELECT batch, sheet, source, row_no, search_volume, {_FOLD.format("keywords")} AS keywords FROM feed_rows),
p AS (SELECT * FROM r WHERE source = 'primary' QUALIFY row_number() OVER (PARTITION BY batch, sheet, keywords ORDER BY row_no DESC) = 1),
s AS (SELECT * FROM r WHERE source = 'secondary' QUALIFY row_number() OVER (PARTITION BY batch, sheet, keywords ORDER BY row_no DESC) = 1)
SELECT p.batch, p.sheet, p.keywords, p.search_volume AS primary_volume, s.search_volume AS secondary_volume,
       p.search_volume IS DISTINCT FROM s.search_volume AS changed
FROM p JOIN s ON p.batch = s.batch AND p.sheet = s.sheet AND p.keywords IS NOT DISTINCT FROM s.keywords
"""

FEED_DUPLICATE_KEYWORDS_SQL = _ALL + f"""
, r AS (SELECT batch, source, sheet, row_no, search_volume, {_FOLD.format("keywords")} AS keywords FROM feed_rows)
SELECT batch, source, sheet, keywords, count(*) AS rows,
       CAST(count(DISTINCT search_volume) + max(CASE WHEN search_volume IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS distinct_volumes,
       arg_max({{'v': search_volume}}, row_no).v AS kept_volume
FROM r GROUP BY ALL HAVING count(*) >= 2
"""

HEADER_FOLDER_MISMATCH_SQL = _ALL + """
SELECT batch, sheet, volume_header, date AS header_date,
       TRY_CAST(substr(batch, 1, 7) || '-01' AS DATE) AS folder_date
FROM manifest WHERE date IS DISTINCT FROM TRY_CAST(substr(batch, 1, 7) || '-01' AS DATE)
"""

CATALOG_CASE_TWINS_SQL = _ALL + f"""
SELECT sheet, bank, {_FOLD.format("keywords")} AS keyword, list_sort(list(DISTINCT keywords)) AS variants,
       count(*) AS catalog_rows
FROM catalog_std WHERE keywords IS NOT NULL GROUP BY ALL HAVING count(DISTINCT keywords) >= 2
"""

MULTI_BANK_KEYWORDS_SQL = _ALL + f"""
SELECT sheet, {_FOLD.format("keywords")} AS keyword, list_sort(list(DISTINCT bank) FILTER (WHERE bank IS NOT NULL)) AS banks,
       CAST(count(DISTINCT bank) AS INTEGER) AS bank_count, count(*) AS catalog_rows
FROM catalog_std WHERE keywords IS NOT NULL GROUP BY ALL HAVING count(DISTINCT bank) >= 2
"""

CATALOG_COVERAGE_BY_SHEET_SQL = ORPHAN_FEED_KEYWORDS_SQL.replace(
    "SELECT m.* FROM merged m", ", orphans AS (SELECT m.* FROM merged m", 1
) + """)
SELECT e.batch, e.sheet, count(*) AS update_rows, count(e.search_volume) AS with_volume,
       count(*) - count(e.search_volume) AS without_volume,
       CAST(count(e.search_volume) AS DOUBLE) / count(*) AS coverage,
       coalesce(any_value(o.n), 0) AS orphan_keywords
FROM enriched e LEFT JOIN (SELECT batch, sheet, count(*) AS n FROM orphans GROUP BY ALL) o
  ON o.batch = e.batch AND o.sheet = e.sheet
GROUP BY e.batch, e.sheet
"""

SHEET_BATCH_STATUS_SQL = _ALL + """
, per AS (
  SELECT batch, sheet,
         bool_or(feed = 'primary' AND file_id NOT IN (SELECT file_id FROM reasons)) AS primary_ok,
         bool_or(feed = 'secondary' AND file_id NOT IN (SELECT file_id FROM reasons)) AS secondary_ok,
         count(*) FILTER (WHERE file_id IN (SELECT file_id FROM reasons)) AS rejected_files
  FROM files GROUP BY ALL
),
grid AS (
  SELECT batch, sheet FROM per
  UNION
  SELECT b.batch, c.sheet FROM (SELECT DISTINCT batch FROM drop_files) b, (SELECT DISTINCT sheet FROM catalog_std) c
),
counts AS (SELECT batch, sheet, count(*) FILTER (WHERE source = 'primary') AS prim_rows,
                  count(*) FILTER (WHERE source = 'secondary') AS sec_rows FROM feed_rows GROUP BY ALL)
SELECT g.batch, g.sheet, coalesce(p.primary_ok, false) AS primary_ok, coalesce(p.secondary_ok, false) AS secondary_ok,
       coalesce(p.rejected_files, 0) AS rejected_files, coalesce(c.prim_rows, 0) AS primary_rows,
       coalesce(c.sec_rows, 0) AS secondary_rows,
       CASE WHEN p.primary_ok AND p.secondary_ok THEN 'merged'
            WHEN p.primary_ok THEN 'primary_only'
            WHEN p.secondary_ok THEN 'secondary_ignored'
            WHEN coalesce(p.rejected_files, 0) > 0 THEN 'rejected'
            ELSE 'no_feed' END AS status
FROM grid g LEFT JOIN per p USING (batch, sheet) LEFT JOIN counts c USING (batch, sheet)
"""

REFRESH_CONTROL_TOTALS_SQL = _ALL + """
SELECT b.batch,
  (SELECT count(*) FROM files f WHERE f.batch = b.batch) AS counted_files,
  (SELECT count(DISTINCT file_id) FROM reasons r WHERE r.batch = b.batch) AS rejected_files,
  (SELECT count(*) FROM quarantined q WHERE q.batch = b.batch) AS quarantined_rows,
  (SELECT count(*) FROM enriched e WHERE e.batch = b.batch) AS update_rows,
  (SELECT count(*) FROM inserted i WHERE i.batch = b.batch) AS inserted_rows,
  (SELECT count(*) FROM inserted i WHERE i.batch = b.batch AND i.search_volume IS NULL) AS null_volumes,
  (SELECT coalesce(sum(search_volume), 0) FROM inserted i WHERE i.batch = b.batch) AS inserted_volume
FROM (SELECT DISTINCT batch FROM drop_files) b
"""

CATALOG_HEADER_REPORT_SQL = """
WITH h AS (SELECT worksheet AS sheet, any_value(cells) FILTER (WHERE row_no = 1) AS header,
                  count(DISTINCT row_no) FILTER (WHERE row_no >= 2) AS data_rows
           FROM catalog_cells GROUP BY worksheet)
SELECT sheet, data_rows,
  list_sort(list_filter(['Bank', 'Segment', 'Keywords Grouping', 'Keywords', 'Country', 'Language'],
                        lambda x: NOT list_contains(coalesce(header, []), x))) AS missing_required,
  list_sort(list_filter(['Local Bank Name', 'English Full Segment Name', 'Local Full Segment Specific Name',
                         'Bank Specific Name', 'EN Translations'], lambda x: NOT list_contains(coalesce(header, []), x))) AS defaulted,
  list_sort(list_distinct(list_filter(coalesce(header, []), lambda x: x IS NOT NULL AND NOT list_contains(
    ['Bank', 'Segment', 'Keywords Grouping', 'Keywords', 'Country', 'Language', 'Local Bank Name',
     'English Full Segment Name', 'Local Full Segment Specific Name', 'Bank Specific Name', 'EN Translations'], x)))) AS ignored
FROM h
"""

BLOCKED_CORRECTIONS_SQL = _ALL + """
SELECT e.KEY_E, e.batch, e.sheet, i.search_volume AS recorded_volume, e.search_volume AS offered_volume
FROM enriched e JOIN imported i ON KEY_JOIN
WHERE e.search_volume IS DISTINCT FROM i.search_volume
""".replace("KEY_E", ", e.".join(_KEY.split(", "))).replace(
    "KEY_JOIN", " AND ".join(f"i.{c} IS NOT DISTINCT FROM e.{c}" for c in _KEY.split(", "))
)

EXPORT_SHEET_UPDATES_SQL = _ALL + """
SELECT m.batch, m.sheet, m.keywords, m.search_volume, f.volume_header
FROM merged m JOIN manifest f USING (batch, sheet)
"""

STREAM_VALIDATION_LOG_SQL = _ALL + """
SELECT r.*, f.arrived_at FROM reasons r JOIN files f USING (file_id)
"""

STREAM_BATCH_ARRIVALS_SQL = _ALL + """
SELECT batch, CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date, count(*) AS files,
       count(*) FILTER (WHERE feed = 'primary') AS primary_files,
       count(*) FILTER (WHERE feed = 'secondary') AS secondary_files,
       count(DISTINCT sheet) AS sheets, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM files GROUP BY ALL
"""

# ---- master analytics ----------------------------------------------------------

_SERIES = ", ".join(_KEY.split(", ")[:11])
_MNUM = "list_position(" + _MONTHS + ", lower({0}))"
_IDX = "({0}.year * 12 + " + _MNUM.format("{0}.month") + " - 1)"
_SERIES_MATCH = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _KEY.split(", ")[:11])
_SER_A = ", ".join(f"a.{c}" for c in _KEY.split(", ")[:11])


def _idx_date(expr: str) -> str:
    return f"make_date(CAST(floor(({expr}) / 12) AS BIGINT), CAST(({expr}) % 12 + 1 AS BIGINT), 1)"


VOLUME_BY_BANK_MONTH_SQL = _ALL + """
SELECT country, bank, year, month, sum(search_volume) AS total_volume, count(*) AS keyword_rows,
       count(*) FILTER (WHERE search_volume IS NULL) AS null_volume_rows
FROM imported GROUP BY ALL
"""

YEAR_TO_DATE_BY_BANK_SQL = _ALL + f"""
, m AS (SELECT country, bank, year, month, coalesce(sum(search_volume), 0) AS month_volume
        FROM imported GROUP BY ALL)
SELECT a.country, a.bank, a.year, a.month, a.month_volume,
       (SELECT sum(b.month_volume) FROM m b WHERE b.country IS NOT DISTINCT FROM a.country
          AND b.bank IS NOT DISTINCT FROM a.bank AND b.year IS NOT DISTINCT FROM a.year
          AND coalesce({_MNUM.format("b.month")}, -1) <= coalesce({_MNUM.format("a.month")}, -1)) AS ytd_volume
FROM m a
"""

MASTER_PERIOD_COUNTS_SQL = _ALL + """
SELECT year, month, count(*) AS rows, count(*) FILTER (WHERE search_volume IS NULL) AS null_volumes,
       sum(search_volume) AS total_volume, count(DISTINCT country) AS distinct_countries,
       count(*) FILTER (WHERE date IS NULL) AS null_dates
FROM imported GROUP BY ALL
"""

SERIES_GAPS_SQL = _ALL + f"""
, s AS (SELECT {_SERIES}, min({_IDX.format("i")}) AS lo, max({_IDX.format("i")}) AS hi,
               count(DISTINCT {_IDX.format("i")}) AS present
        FROM imported i GROUP BY ALL)
SELECT {_SERIES}, {_idx_date("lo")} AS first_month, {_idx_date("hi")} AS last_month,
       CAST(present AS INTEGER) AS months_present, CAST(hi - lo + 1 - present AS INTEGER) AS months_missing
FROM s WHERE hi - lo + 1 - present > 0
"""

KEYWORD_FIRST_SEEN_SQL = _ALL + f"""
SELECT country, {_FOLD.format("keywords")} AS keyword,
       min(make_date(year, {_MNUM.format("month")}, 1)) AS first_month,
       min(make_date(year, {_MNUM.format("month")}, 1)) FILTER (WHERE search_volume IS NOT NULL) AS first_volume_month
FROM imported WHERE keywords IS NOT NULL GROUP BY ALL
"""

_PREV_MONTH = f"""
, idx AS (SELECT *, {_IDX.format("imported")} AS ix FROM imported),
pairs AS (
  SELECT a.*, (SELECT b.search_volume FROM idx b WHERE {_SERIES_MATCH} AND b.ix = a.ix - 1
               ORDER BY b.search_volume DESC NULLS LAST LIMIT 1) AS prev_volume
  FROM idx a)
"""

VOLUME_SPIKES_SQL = _ALL + _PREV_MONTH + f"""
SELECT {_SERIES}, year, month, search_volume, prev_volume,
       CAST(search_volume AS DOUBLE) / prev_volume AS ratio
FROM pairs WHERE prev_volume >= 10 AND search_volume >= 3 * prev_volume
"""

KEYWORD_MONTH_OVER_MONTH_SQL = _ALL + _PREV_MONTH + f"""
SELECT {_SERIES}, year, month, search_volume, prev_volume, search_volume - prev_volume AS change,
       CASE WHEN prev_volume <> 0 THEN CAST(search_volume - prev_volume AS DOUBLE) / prev_volume END AS pct_change
FROM pairs
"""

KEYWORD_YEAR_OVER_YEAR_SQL = _ALL + f"""
, pairs AS (
  SELECT a.*, (SELECT b.search_volume FROM imported b WHERE {_SERIES_MATCH} AND b.month = a.month
               AND b.year = a.year - 1) AS prev_year_volume
  FROM imported a)
SELECT {_SERIES}, year, month, search_volume, prev_year_volume, search_volume - prev_year_volume AS change,
       CASE WHEN prev_year_volume <> 0 THEN CAST(search_volume - prev_year_volume AS DOUBLE) / prev_year_volume END AS pct_change
FROM pairs
"""

ROLLING_THREE_MONTH_VOLUME_SQL = _ALL + f"""
, idx AS (SELECT *, {_IDX.format("imported")} AS ix FROM imported)
SELECT {_SER_A}, a.year, a.month,
       (SELECT avg(b.search_volume) FROM idx b WHERE {_SERIES_MATCH} AND b.ix BETWEEN a.ix - 2 AND a.ix) AS avg_volume,
       CAST((SELECT count(DISTINCT b.ix) FROM idx b WHERE {_SERIES_MATCH} AND b.ix BETWEEN a.ix - 2 AND a.ix
             AND b.search_volume IS NOT NULL) AS INTEGER) AS months_used
FROM idx a
"""

_KW_VOL = f"""
, kv AS (SELECT country, language, year, month, {_FOLD.format("keywords")} AS keyword, max(search_volume) AS volume
         FROM imported WHERE keywords IS NOT NULL GROUP BY ALL)
"""

COUNTRY_MONTH_VOLUME_SQL = _ALL + _KW_VOL + """
SELECT country, language, year, month, count(*) AS distinct_keywords, sum(volume) AS total_volume
FROM kv GROUP BY ALL
"""

TOP_KEYWORDS_BY_COUNTRY_SQL = _ALL + f"""
, kv AS (SELECT country, year, month, {_FOLD.format("keywords")} AS keyword, max(search_volume) AS volume
         FROM imported WHERE keywords IS NOT NULL GROUP BY ALL HAVING max(search_volume) IS NOT NULL)
SELECT country, year, month, CAST(r AS INTEGER) AS rank, keyword, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY country, year, month ORDER BY volume DESC, keyword ASC) AS r FROM kv)
WHERE r <= 10
"""

KEYWORD_RANK_WITHIN_BANK_SQL = _ALL + """
SELECT KEY, search_volume,
       CAST(rank() OVER (PARTITION BY country, bank, year, month ORDER BY search_volume DESC) AS INTEGER) AS rank
FROM imported WHERE search_volume IS NOT NULL
""".replace("KEY", _KEY)

BANK_SHARE_OF_SEARCH_SQL = _ALL + """
, b AS (SELECT country, year, month, bank, coalesce(sum(search_volume), 0) AS bank_volume FROM imported GROUP BY ALL)
SELECT *, CASE WHEN market_volume <> 0 THEN CAST(bank_volume AS DOUBLE) / market_volume END AS share FROM (
  SELECT *, sum(bank_volume) OVER (PARTITION BY country, year, month) AS market_volume FROM b)
"""

SEGMENT_ROLLUP_SQL = _ALL + """
SELECT year, month, CAST(3 - grouping(country) - grouping(segment) - grouping(bank) AS INTEGER) AS level,
       country, segment, bank, sum(search_volume) AS total_volume, count(*) AS rows
FROM imported
GROUP BY GROUPING SETS ((year, month, country, segment, bank), (year, month, country, segment),
                        (year, month, country), (year, month))
"""

KEYWORD_YEAR_PIVOT_SQL = _ALL + f"""
SELECT {_SERIES}, year, {", ".join(f"max(search_volume) FILTER (WHERE lower(month) = '{m}') AS {m}" for m in
    ['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'])}
FROM imported WHERE year = 2025 GROUP BY ALL
"""

KEYWORD_SEARCH_SQL = _ALL + f"""
SELECT * FROM imported WHERE contains({_FOLD.format("keywords")}, 'card')
"""

CROSS_MARKET_KEYWORDS_SQL = _ALL + f"""
SELECT {_FOLD.format("keywords")} AS keyword, list_sort(list(DISTINCT country)) AS countries,
       CAST(count(DISTINCT country) AS INTEGER) AS country_count, sum(search_volume) AS total_volume
FROM imported WHERE keywords IS NOT NULL AND country IS NOT NULL GROUP BY ALL HAVING count(DISTINCT country) >= 2
"""

DESCRIPTOR_DRIFT_SQL = _ALL + f"""
SELECT bank, keywords, country, language,
       CAST(count(DISTINCT (local_bank_name, segment, english_full_segment_name, local_full_segment_specific_name,
                            bank_specific_name, keywords_grouping, en_translations)) AS INTEGER) AS variants,
       count(*) AS rows, {_idx_date("min(" + _IDX.format("imported") + ")")} AS first_month,
       {_idx_date("max(" + _IDX.format("imported") + ")")} AS last_month
FROM imported GROUP BY ALL HAVING variants > 1
"""

HISTORY_DUPLICATE_KEYS_SQL = """
SELECT KEY, count(*) AS row_count,
       CAST(count(DISTINCT search_volume) + max(CASE WHEN search_volume IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS distinct_volumes,
       max(row_no) AS kept_row_no, arg_max({'v': search_volume}, row_no).v AS kept_volume
FROM master_history GROUP BY ALL HAVING count(*) >= 2
""".replace("KEY", _KEY)

HISTORY_CASE_SPLIT_KEYS_SQL = f"""
SELECT bank, country, language, {_FOLD.format("keywords")} AS keyword,
       list_sort(list(DISTINCT keywords)) AS variants, count(*) AS rows
FROM master_history WHERE keywords IS NOT NULL GROUP BY ALL HAVING count(DISTINCT keywords) >= 2
"""

NEAR_MISS_KEYWORDS_SQL = ORPHAN_FEED_KEYWORDS_SQL.replace(
    "SELECT m.* FROM merged m", ", orphans AS (SELECT m.* FROM merged m", 1
) + f""")
, loose AS (SELECT *, regexp_replace(trim(nfc_normalize(x)), '\\s+', ' ', 'g') AS lx FROM (
    SELECT batch, sheet, keywords AS x, 'feed' AS side FROM orphans WHERE keywords IS NOT NULL
    UNION ALL
    SELECT NULL, sheet, kw, 'catalog' FROM {_CAT_KW} WHERE kw IS NOT NULL))
SELECT DISTINCT f.batch, f.sheet, f.x AS feed_keyword, c.x AS catalog_keyword
FROM loose f JOIN loose c ON f.side = 'feed' AND c.side = 'catalog' AND f.sheet = c.sheet AND f.lx = c.lx
WHERE f.x <> c.x
"""

KEYWORD_GROUPING_VOLUME_SQL = _ALL + f"""
, kv AS (SELECT country, keywords_grouping, year, month, {_FOLD.format("keywords")} AS keyword,
                max(search_volume) AS volume
         FROM imported WHERE keywords IS NOT NULL GROUP BY ALL)
SELECT k.country, k.keywords_grouping, k.year, k.month, count(*) AS distinct_keywords, sum(volume) AS total_volume,
       any_value(b.banks) AS banks
FROM kv k JOIN (SELECT country, keywords_grouping, year, month, count(DISTINCT bank) AS banks
                FROM imported WHERE keywords IS NOT NULL GROUP BY ALL) b
  ON b.country IS NOT DISTINCT FROM k.country AND b.keywords_grouping IS NOT DISTINCT FROM k.keywords_grouping
 AND b.year IS NOT DISTINCT FROM k.year AND b.month IS NOT DISTINCT FROM k.month
GROUP BY k.country, k.keywords_grouping, k.year, k.month
"""

FEED_VOLUME_RECONCILIATION_SQL = ORPHAN_FEED_KEYWORDS_SQL.replace(
    "SELECT m.* FROM merged m", ", orphans AS (SELECT m.* FROM merged m", 1
) + """)
SELECT m.batch, m.sheet, count(*) AS merged_keywords, count(*) FILTER (WHERE m.source = 'secondary') AS from_secondary,
       coalesce(sum(m.search_volume), 0) AS merged_volume,
       coalesce(sum(m.search_volume) FILTER (WHERE o.sheet IS NULL), 0) AS matched_volume,
       coalesce(sum(m.search_volume) FILTER (WHERE o.sheet IS NOT NULL), 0) AS orphan_volume
FROM merged m LEFT JOIN orphans o
  ON o.batch = m.batch AND o.sheet = m.sheet AND o.keywords IS NOT DISTINCT FROM m.keywords
GROUP BY m.batch, m.sheet
"""

BANK_VOLUME_CHANGE_SQL = _ALL + f"""
, b AS (SELECT country, bank, year, month, sum(search_volume) AS bank_volume, {_IDX.format("imported")} AS ix
        FROM imported GROUP BY country, bank, year, month)
SELECT a.country, a.bank, a.year, a.month, a.bank_volume, p.bank_volume AS prev_volume,
       a.bank_volume - p.bank_volume AS change,
       CASE WHEN p.bank_volume <> 0 THEN CAST(a.bank_volume - p.bank_volume AS DOUBLE) / p.bank_volume END AS pct_change
FROM b a LEFT JOIN b p ON p.country IS NOT DISTINCT FROM a.country AND p.bank IS NOT DISTINCT FROM a.bank
                      AND p.ix = a.ix - 1
"""

TRANSLATION_CLUSTERS_SQL = _ALL + f"""
, links AS (SELECT {_FOLD.format("keywords")} AS u, {_FOLD.format("en_translations")} AS v FROM catalog_std
            WHERE keywords IS NOT NULL AND en_translations IS NOT NULL AND en_translations <> '-'),
edges AS (SELECT u, v FROM links UNION SELECT v, u FROM links),
nodes AS (SELECT u AS node FROM edges UNION SELECT v FROM edges),
reach AS (
  WITH RECURSIVE r(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.node, e.v FROM r JOIN edges e ON e.u = r.other)
  SELECT * FROM r),
labels AS (SELECT node, min(other) AS cluster FROM reach GROUP BY node)
SELECT node, cluster, count(*) OVER (PARTITION BY cluster) AS size FROM labels
"""
