"""DuckDB SQL equivalents of the queries in :mod:`barflow.plans.bars`."""

from barflow.columns import BAR_VALUES, OHLCV, PRICES
from barflow.plans.common_sql import (
    SYMBOL_DATE_WINDOW,
    DELIVERIES,
    IN_REFRESH_SCOPE,
    IS_TRACKED,
    LABELED,
    AS_OF_DATE,
    clean_bars_sql,
    format_each,
    direction_label_sql,
    aggregate_trades_sql,
    with_labels,
)

DAILY_REFRESH = with_labels(clean_bars_sql(IN_REFRESH_SCOPE))

SCAN_BARS = f"""
SELECT seq, symbol, date, {", ".join(BAR_VALUES)} FROM ({DELIVERIES})
WHERE {IS_TRACKED} AND date >= DATE '2024-01-01' AND date < DATE '2024-07-01'
"""

REFRESH_SUMMARY = f"""
SELECT symbol, count(seq) AS fetched_rows, count(DISTINCT date) AS clean_rows,
    greatest(clean_rows - 1, 0) AS labeled_rows, min(date) AS first_date, max(date) AS last_date,
    CAST({AS_OF_DATE} - last_date AS INT) AS age_days,
    CASE WHEN clean_rows = 0 THEN 'empty' WHEN clean_rows = 1 THEN 'too_short'
        WHEN age_days > 7 THEN 'stale' ELSE 'ok' END AS status
FROM instruments LEFT JOIN (SELECT * FROM ({DELIVERIES}) WHERE {IN_REFRESH_SCOPE}) USING (symbol)
WHERE tracked GROUP BY symbol
"""

CLEAN_BARS = clean_bars_sql()

BARS_UPSERT = f"""
SELECT n.*, CASE WHEN o.symbol IS NULL THEN 'inserted'
    WHEN {format_each("n.{0} IS DISTINCT FROM o.{0}", BAR_VALUES, " OR ")} THEN 'updated'
    ELSE 'unchanged' END AS change
FROM ({clean_bars_sql()}) n LEFT JOIN ({clean_bars_sql("fetched_at < DATE '2024-12-01'")}) o
    ON n.symbol = o.symbol AND n.date = o.date
"""

BARS_FROM_TRADES = aggregate_trades_sql("CAST(traded_at AS DATE) AS date")

_DOWNLOADS_CTE = r"""
WITH split AS (
    SELECT *, regexp_split_to_array(coalesce(body, ''), '\r?\n') AS lines,
        string_split(replace(lower(lines[1]), ' ', '_'), ',') AS header
    FROM provider_files
), numbered AS (
    SELECT file_id, header, string_split(unnest(lines), ',') AS fields,
        generate_subscripts(lines, 1) AS line_no
    FROM split
), dated AS (
    SELECT *, fields[list_position(header, 'date')] AS date_text,
        CASE WHEN regexp_matches(date_text, '^\d{4}-\d{2}-\d{2}') AND date_text NOT LIKE '0000%'
            THEN try_cast(left(date_text, 10) AS DATE) END AS date
    FROM numbered WHERE line_no > 1 AND date_text <> ''
), counted AS (
    SELECT file_id, count(*) AS line_count, count(date) AS good_count FROM dated GROUP BY ALL
), absent AS (
    SELECT file_id, string_agg(name, ',' ORDER BY place) AS names
    FROM split, unnest(['date', 'open', 'high', 'low', 'close', 'volume'])
        WITH ORDINALITY AS required(name, place)
    WHERE NOT list_contains(header, name) GROUP BY ALL
), audit AS (
    SELECT file_id, symbol,
        CASE WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN names IS NOT NULL THEN 'missing_columns' WHEN line_count IS NULL THEN 'no_rows'
            WHEN good_count < line_count THEN 'bad_date' ELSE 'ok' END AS status,
        coalesce(names, '') AS missing_columns, list_contains(header, 'adj_close') AS has_adj_close,
        coalesce(line_count, 0) AS dated_lines
    FROM split LEFT JOIN counted USING (file_id) LEFT JOIN absent USING (file_id)
)
"""

PROVIDER_FILE_AUDIT = f"{_DOWNLOADS_CTE} SELECT * FROM audit"

_NUMERIC_FIELD_TEMPLATE = r"""nullif(regexp_extract(
    fields[list_position(header, '{0}')], '^-?\d+(\.\d+)?([eE][+-]?\d+)?$'), '') AS {0}"""
_CAST_DOUBLE_TEMPLATE = (
    "CASE WHEN isfinite(try_cast({0} AS DOUBLE)) THEN CAST({0} AS DOUBLE) END AS {0}"
)

PROVIDER_FILE_INGEST = f"""
{_DOWNLOADS_CTE}, texts AS (
    SELECT file_id, line_no, symbol, date, {format_each(_NUMERIC_FIELD_TEMPLATE, BAR_VALUES)}
    FROM dated JOIN audit USING (file_id) WHERE status = 'ok'
)
SELECT file_id, CAST(line_no AS INT) AS line_no, symbol, date, {format_each(_CAST_DOUBLE_TEMPLATE, PRICES)},
    CASE WHEN try_cast(volume AS DECIMAL(38, 18)) = floor(try_cast(volume AS DECIMAL(38, 18)))
        THEN try_cast(CAST(volume AS DECIMAL(38, 18)) AS BIGINT) END AS volume,
    {_CAST_DOUBLE_TEMPLATE.format("adj_close")}
FROM texts
"""

PROVIDER_SCHEMA_CHANGES = rf"""
{_DOWNLOADS_CTE}, cells AS (
    SELECT file_id, column_name, fields[list_position(header, column_name)] AS field,
        CASE WHEN field NOT IN ('', 'NaN', 'n/a') THEN field END AS cell
    FROM dated, unnest(list_distinct(header)) AS names(column_name)
), typed AS (
    SELECT file_id, column_name, CASE WHEN count(cell) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(cell, '-?\d+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '-?\d+(\.\d+)?([eE][+-]?\d+)?|-?inf')) THEN 'float'
        WHEN count(cell) = count(*) FILTER (
            strftime(try_cast(left(cell, 10) AS DATE), '%Y-%m-%d') = left(cell, 10)) THEN 'date'
        ELSE 'text' END AS data_type
    FROM cells GROUP BY ALL
), used AS (
    SELECT file_id, symbol, lag(file_id) OVER (PARTITION BY symbol ORDER BY file_id) AS previous_id
    FROM audit WHERE dated_lines > 0
), paired AS (
    SELECT u.file_id, column_name, symbol, previous_id,
        max(data_type) FILTER (t.file_id = u.file_id) AS data_type,
        max(data_type) FILTER (t.file_id = previous_id) AS previous_type
    FROM used u JOIN typed t ON t.file_id IN (u.file_id, previous_id) GROUP BY ALL
)
SELECT file_id, column_name, symbol,
    CASE WHEN column_name IN ('date', {format_each("'{0}'", OHLCV)}) THEN 'required'
        WHEN column_name = 'adj_close' THEN 'optional' ELSE 'extra' END AS role,
    data_type, previous_type,
    CASE WHEN previous_id IS NULL THEN 'first' WHEN previous_type IS NULL THEN 'added'
        WHEN data_type IS NULL THEN 'dropped' WHEN data_type <> previous_type THEN 'retyped'
        ELSE 'same' END AS change
FROM paired
"""

LABELED_CSV_ROUND_TRIP = f"SELECT * EXCLUDE (stored_at) FROM ({LABELED})"

CLEANING_DIAGNOSTICS = f"""
WITH arrivals AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, date) AS copies,
        lag(date IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY seq) AS previous_date
    FROM ({DELIVERIES})
), going_in AS (
    SELECT symbol, count(*) AS input_rows,
        {format_each("count(*) - count({0}) AS missing_{0}", ("date", *BAR_VALUES))},
        count(date) FILTER (copies > 1) AS duplicate_rows,
        count(*) FILTER (date < previous_date) AS order_breaks
    FROM arrivals GROUP BY symbol
)
SELECT going_in.*, count(date) AS clean_rows,
    {format_each("count(*) FILTER ({0} < 0) AS negative_{0}", OHLCV)}
FROM going_in LEFT JOIN ({clean_bars_sql()}) USING (symbol) GROUP BY ALL
"""

_CELL_SELECT_TEMPLATE = "SELECT symbol, date, seq, '{0}' AS column_name, CAST({0} AS DOUBLE) AS cell FROM dated"

FILLED_CELLS = f"""
WITH dated AS (SELECT * FROM ({DELIVERIES}) WHERE date IS NOT NULL)
SELECT symbol, date, column_name, last_value(cell IGNORE NULLS) OVER w AS filled_value,
    last_value(CASE WHEN cell IS NOT NULL THEN seq END IGNORE NULLS) OVER w AS source_seq,
    last_value(CASE WHEN cell IS NOT NULL THEN date END IGNORE NULLS) OVER w AS source_date,
    CAST(date - source_date AS INT) AS age_days
FROM ({format_each(_CELL_SELECT_TEMPLATE, BAR_VALUES, " UNION ALL ")})
WINDOW w AS (PARTITION BY symbol, column_name ORDER BY date, seq ROWS UNBOUNDED PRECEDING)
QUALIFY seq = max(seq) OVER (PARTITION BY symbol, date) AND cell IS NULL
    AND filled_value IS NOT NULL
"""

DUPLICATE_DATES = f"""
SELECT symbol, date, count(*) AS deliveries,
    count(DISTINCT struct_pack({", ".join(OHLCV)})) AS versions,
    min(seq) AS first_seq, max(seq) AS kept_seq,
    first(close ORDER BY seq) AS first_close, last(close ORDER BY seq) AS kept_close
FROM ({DELIVERIES}) WHERE date IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

LABEL_RESTATEMENTS = f"""
WITH firsts AS (
    SELECT symbol, date, first(close ORDER BY seq) AS close
    FROM ({DELIVERIES}) WHERE date IS NOT NULL GROUP BY ALL
), closes AS (
    SELECT symbol, date, last_value(firsts.close IGNORE NULLS) OVER ({SYMBOL_DATE_WINDOW}) AS first_close,
        finals.close AS final_close
    FROM firsts JOIN ({clean_bars_sql()}) finals USING (symbol, date)
)
SELECT *, {direction_label_sql("first_close", "lead(first_close) OVER w")} AS first_target,
    {direction_label_sql("final_close", "lead(final_close) OVER w")} AS final_target
FROM closes WINDOW w AS ({SYMBOL_DATE_WINDOW})
QUALIFY lead(date) OVER w IS NOT NULL AND first_target <> final_target
"""
