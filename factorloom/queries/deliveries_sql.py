"""DuckDB SQL for the delivery queries."""

from __future__ import annotations

from factorloom.queries.build_sql import BUILD_MERGED_PANEL
from factorloom.queries.inputs_sql import (
    VENDOR_SECURITY_COLUMNS,
    format_each,
    month,
    number,
    whole,
)

READ_SECURITY_FILES = f"""
WITH split AS (
    SELECT line_id, string_split(line_text, chr(9)) AS field
    FROM security_lines WHERE trim(line_text, ' ') <> ''
)
SELECT line_id, {whole("field[1]")} AS security_id, {whole("field[8]")} AS company_id,
    {month("field[2]")} AS month_end, {whole("field[3]")} AS share_code,
    {whole("field[4]")} AS exchange_code, nullif(field[6], '') AS company_name,
    nullif(field[5], '') AS ticker, nullif(field[7], '') AS share_class,
    {number("field[14]")} AS raw_price, {number("field[16]")} AS ret,
    {number("field[17]")} AS bid, {number("field[18]")} AS ask,
    {whole("field[19]")} AS raw_shares, {whole("field[15]")} AS raw_volume,
    {number("field[20]")} AS price_factor, {number("field[21]")} AS share_factor
FROM split WHERE field[1] <> 'PERMNO' AND len(field) <= 22"""

REJECTED_SECURITY_LINES = """
SELECT * FROM security_lines
WHERE len(string_split(line_text, chr(9))) > 22 AND split_part(line_text, chr(9), 1) <> 'PERMNO'"""

LATEST_UPDATES = f"""
SELECT * FROM (SELECT *, {month("trade_date")} AS trade_month FROM security_updates)
WHERE trade_month IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY permno, trade_month ORDER BY received_at DESC, update_id DESC) = 1"""

UPSERT_SECURITY_UPDATES = f"""
WITH winners AS ({LATEST_UPDATES})
SELECT {format_each("{0}", VENDOR_SECURITY_COLUMNS)}, update_id FROM winners
UNION ALL
SELECT {format_each("{0}", VENDOR_SECURITY_COLUMNS)}, NULL
FROM (SELECT *, {month("trade_date")} AS trade_month FROM security_months)
ANTI JOIN winners USING (permno, trade_month)"""

_COMPARED_COLUMNS = ["ret", "market_cap", "cum_log_ret", "turnover", "book_equity"]

REFRESH_MERGED_PANEL = f"""
SELECT company_id, month_end,
    CASE WHEN was.month_end IS NULL THEN 'added' WHEN now.month_end IS NULL THEN 'removed'
        ELSE 'kept' END AS status,
    {format_each("now.{0}", _COMPARED_COLUMNS)}, {format_each("was.{0} AS old_{0}", _COMPARED_COLUMNS)}
FROM ({BUILD_MERGED_PANEL.replace("security_months", f"({UPSERT_SECURITY_UPDATES})")}) now
FULL JOIN ({BUILD_MERGED_PANEL}) was USING (company_id, month_end)"""

APPEND_DELIVERIES = """
SELECT 'update' AS delivery, * FROM security_updates
UNION ALL BY NAME
SELECT 'extract' AS delivery, * FROM security_months"""
