"""Column expressions shared by the operators; all run inside the JVM."""

from kwledger.functions.columns import (
    fold_keyword,
    header_month,
    header_period_ok,
    header_year,
    month_index,
    month_number,
    month_start,
    pack,
    parse_volume,
    trim_white,
    unpack,
    utc_day,
)
