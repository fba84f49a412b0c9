"""Column names, keys and declared schemas of the ledger's tables."""

from pyspark.sql import types as T

# The thirteen columns that identify a master record, in master order.
KEY = [
    "bank",
    "local_bank_name",
    "segment",
    "english_full_segment_name",
    "local_full_segment_specific_name",
    "bank_specific_name",
    "keywords_grouping",
    "en_translations",
    "keywords",
    "country",
    "language",
    "month",
    "year",
]

# The eleven descriptive columns: a keyword's monthly series.
SERIES = KEY[:11]

# Master columns as a refresh returns them.
MASTER = KEY + ["date", "search_volume", "remarks"]

# Master columns as the import keeps them.
IMPORTED = ["row_no"] + MASTER

# Catalog output column -> workbook header text, for columns every worksheet has.
REQUIRED_HEADERS = {
    "bank": "Bank",
    "segment": "Segment",
    "keywords_grouping": "Keywords Grouping",
    "keywords": "Keywords",
    "country": "Country",
    "language": "Language",
}

# Catalog output column -> workbook header text, for columns defaulted to '-'.
OPTIONAL_HEADERS = {
    "local_bank_name": "Local Bank Name",
    "english_full_segment_name": "English Full Segment Name",
    "local_full_segment_specific_name": "Local Full Segment Specific Name",
    "bank_specific_name": "Bank Specific Name",
    "en_translations": "EN Translations",
}

# Master column -> header text in the workbooks that analysts receive.
MASTER_HEADERS = {c: (REQUIRED_HEADERS | OPTIONAL_HEADERS).get(c, c.replace("_", " ").title()) for c in MASTER}

# Header spellings the original tool tested before filling the two segment-name
# columns (output column -> header it tested).
LEGACY_TESTED_HEADERS = {
    "local_full_segment_specific_name": "Local Full Segment Name",
    "english_full_segment_name": "English Full Segment Specific Name",
}

PLACEHOLDER = "-"

# Catalog descriptive columns in master order.
CATALOG_COLUMNS = SERIES

# English three-letter month abbreviations, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Feed layout: cell positions (0-based) and minimum header width per feed.
KEYWORD_CELL = {"primary": 0, "secondary": 1}
VOLUME_CELL = {"primary": 13, "secondary": 4}
MIN_HEADER_CELLS = {"primary": 14, "secondary": 5}
DATA_WORKSHEET = "Keywords"

DROP_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("batch", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

FEED_CELLS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("worksheet", T.StringType()),
        T.StructField("worksheet_index", T.IntegerType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

CATALOG_CELLS = T.StructType(
    [
        T.StructField("worksheet", T.StringType()),
        T.StructField("worksheet_index", T.IntegerType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

_S = T.StringType()

MASTER_HISTORY = T.StructType(
    [T.StructField("row_no", T.LongType())]
    + [T.StructField(c, _S) for c in KEY[:12]]
    + [
        T.StructField("year", T.LongType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("search_volume", T.LongType()),
        T.StructField("remarks", _S),
    ]
)

# The partitioned master table: year and month are directory partitions.
# source_batch and source_sheet record which batch and sheet inserted a row
# (null on rows of the imported history), source_delivery the arrival day that
# a daily run applied.
MASTER_TABLE = T.StructType(
    [T.StructField("row_no", T.LongType())]
    + [T.StructField(c, _S) for c in KEY[:11]]
    + [
        T.StructField("date", T.DateType()),
        T.StructField("search_volume", T.LongType()),
        T.StructField("remarks", _S),
        T.StructField("source_batch", _S),
        T.StructField("source_sheet", _S),
        T.StructField("source_delivery", T.DateType()),
        T.StructField("year", T.LongType()),
        T.StructField("month", _S),
    ]
)
