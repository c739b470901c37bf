"""Reference SQL (DuckDB dialect) stating what each batch query returns.

The tables are registered as views under their own names.  These texts are
an independent statement of each query's result, used by the test suite
to check the Spark plans; they are not used by the pipeline itself.
"""

from __future__ import annotations

from quotelake.schemas import EXPECTED_HEADER

_MEASURES = "buy_rate, sell_rate, buy_price, sell_price, base_price"
_DECIMAL = r"'^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"
_DATE = r"'^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'"


def _num(expr: str) -> str:
    return (f"CASE WHEN regexp_matches(replace({expr}, ',', '.'), {_DECIMAL}) "
            f"THEN TRY_CAST(replace({expr}, ',', '.') AS DOUBLE) END")


def _date(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, {_DATE}) THEN CAST(try_strptime({expr}, '%d/%m/%Y') AS DATE) END"


def _spread(buy: str = "buy_rate", sell: str = "sell_rate") -> str:
    return f"CASE WHEN {buy} <> 0 THEN 100 * ({sell} - {buy}) / {buy} END"


def _complete(cols: list[str], measures: list[str]) -> str:
    parts = [f"{c} IS NOT NULL" for c in cols] + [f"NOT isnan({m})" for m in measures]
    return " AND ".join(parts)


_M = ["buy_rate", "sell_rate", "buy_price", "sell_price", "base_price"]

SILVER_CTE = f"""silver AS (
  SELECT {_MEASURES}, upper(bond_class) AS bond_class, updated_at, CAST(updated_at AS DATE) AS base_date
  FROM (SELECT DISTINCT {_MEASURES}, bond_class, updated_at FROM bronze_quotes) d
  WHERE {_complete(_M + ['bond_class', 'updated_at'], _M)}
)"""

SILVER_QUOTE_CTE = f"""silver_q AS (
  SELECT {_MEASURES}, upper(bond_class) AS bond_class, updated_at, maturity_date, quote_date AS base_date
  FROM (SELECT DISTINCT {_MEASURES}, bond_class, updated_at, maturity_date, quote_date FROM bronze_quotes) d
  WHERE {_complete(_M + ['bond_class', 'maturity_date', 'quote_date'], _M)}
)"""

_GOLD_SELECT = f"""count(*) AS n_records,
  avg(buy_rate) AS avg_buy_rate, avg(sell_rate) AS avg_sell_rate, avg(buy_price) AS avg_buy_price,
  avg(sell_price) AS avg_sell_price, avg(base_price) AS avg_base_price,
  avg({_spread()}) AS avg_spread_pct"""

GOLD_CTE = f"""gold AS (
  SELECT base_date, bond_class, {_GOLD_SELECT} FROM silver GROUP BY base_date, bond_class
)"""

_HEADER = EXPECTED_HEADER.replace("'", "''")

FILE_LINES_CTE = f"""files AS (SELECT DISTINCT file_id, run_at FROM quote_files),
heads AS (SELECT file_id, line AS header FROM quote_lines WHERE line_no = 1),
finfo AS (
  SELECT f.file_id, f.run_at, h.header, coalesce(h.header = '{_HEADER}', false) AS header_ok
  FROM files f LEFT JOIN heads h USING (file_id)
),
flines AS (
  SELECT l.file_id, l.line_no, l.line, i.run_at, i.header_ok, string_split(l.line, ';') AS f
  FROM quote_lines l JOIN finfo i USING (file_id) WHERE l.line_no > 1
),
good AS (SELECT * FROM flines WHERE header_ok AND len(f) = 8),
scan AS (
  SELECT file_id, line_no, run_at, f[1] AS bond_name,
    {_date('f[2]')} AS maturity_date, {_date('f[3]')} AS quote_date,
    {_num('f[4]')} AS buy_rate, {_num('f[5]')} AS sell_rate, {_num('f[6]')} AS buy_price,
    {_num('f[7]')} AS sell_price, {_num('f[8]')} AS base_price
  FROM good
),
classed AS (
  SELECT *, CASE bond_name WHEN 'Tesouro IPCA+' THEN 'IPCA' WHEN 'Tesouro Prefixado' THEN 'PRE-FIXADOS' END AS bond_class
  FROM scan
),
wanted AS (SELECT * FROM classed WHERE bond_class IS NOT NULL),
stamped AS (
  SELECT *, run_at - INTERVAL 1 HOUR
         + to_microseconds(100000 * (row_number() OVER (PARTITION BY file_id, bond_class ORDER BY line_no) - 1))
         AS seq_at
  FROM wanted
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


DROP_INCOMPLETE_SQL = f"SELECT * FROM bronze_quotes WHERE {_complete(_M + ['bond_class', 'updated_at'], _M)}"

DEDUP_ROWS_SQL = f"SELECT DISTINCT {_MEASURES}, bond_class, updated_at FROM bronze_quotes"

DERIVE_BASE_DATE_SQL = "SELECT updated_at, CAST(updated_at AS DATE) AS base_date FROM bronze_quotes"

CAST_DATES_SQL = "SELECT CAST(maturity_date AS DATE) AS maturity_date, CAST(quote_date AS DATE) AS base_date FROM bronze_quotes"

NORMALIZE_UPPER_SQL = "SELECT bond_class, upper(bond_class) AS class_upper FROM bronze_quotes"

SPREAD_PCT_SQL = f"SELECT buy_rate, sell_rate, {_spread()} AS spread_pct FROM bronze_quotes"

SILVER_CLEAN_SQL = _with(SILVER_CTE) + "SELECT * FROM silver"

SILVER_CLEAN_QUOTE_BASIS_SQL = _with(SILVER_QUOTE_CTE) + "SELECT * FROM silver_q"

SILVER_CLEAN_RELOAD_SAFE_SQL = f"""
SELECT {_MEASURES}, upper(bond_class) AS bond_class, updated_at, maturity_date, quote_date,
       CAST(updated_at AS DATE) AS base_date
FROM (SELECT {_MEASURES}, bond_class, maturity_date, quote_date, min(updated_at) AS updated_at
      FROM bronze_quotes GROUP BY ALL) g
WHERE {_complete(_M + ['bond_class', 'updated_at'], _M)}
"""

GOLD_DAILY_METRICS_SQL = _with(SILVER_CTE, GOLD_CTE) + "SELECT * FROM gold ORDER BY base_date, bond_class"

GOLD_DAILY_METRICS_QUOTE_BASIS_SQL = _with(SILVER_QUOTE_CTE) + (
    f"SELECT base_date, bond_class, {_GOLD_SELECT} FROM silver_q GROUP BY base_date, bond_class "
    "ORDER BY base_date, bond_class"
)

GROUP_COUNT_SQL = _with(SILVER_CTE) + "SELECT base_date, bond_class, count(*) AS n_records FROM silver GROUP BY ALL"

GROUP_MEANS_SQL = _with(SILVER_CTE) + """SELECT base_date, bond_class,
  avg(buy_rate) AS avg_buy_rate, avg(sell_rate) AS avg_sell_rate, avg(buy_price) AS avg_buy_price,
  avg(sell_price) AS avg_sell_price, avg(base_price) AS avg_base_price
FROM silver GROUP BY ALL"""

GROUP_SPREAD_PCT_SQL = _with(SILVER_CTE) + f"""SELECT base_date, bond_class, avg({_spread()}) AS avg_spread_pct
FROM silver GROUP BY ALL"""

SORT_ROWS_SQL = GOLD_DAILY_METRICS_SQL

PREVIEW_ROWS_SQL = GOLD_DAILY_METRICS_SQL + " LIMIT 5"

SQL_OVER_VIEW_SQL = GOLD_DAILY_METRICS_SQL

ROW_COUNT_AUDIT_SQL = _with(SILVER_CTE, GOLD_CTE) + """
SELECT 'read' AS stage, bond_class, count(*) AS n_rows FROM bronze_quotes GROUP BY bond_class
UNION ALL SELECT 'cleaned', upper(bond_class), count(*) FROM silver GROUP BY upper(bond_class)
UNION ALL SELECT 'aggregated', upper(bond_class), count(*) FROM gold GROUP BY upper(bond_class)"""

GOLD_BY_SERIES_SQL = _with(SILVER_QUOTE_CTE) + (
    f"SELECT base_date, bond_class, maturity_date, {_GOLD_SELECT} FROM silver_q "
    "GROUP BY base_date, bond_class, maturity_date"
)

CSV_SCAN_SQL = _with(FILE_LINES_CTE) + (
    f"SELECT file_id, line_no, bond_name, maturity_date, quote_date, {_MEASURES} FROM scan"
)

RENAME_COLUMNS_SQL = _with(FILE_LINES_CTE) + """SELECT file_id, line_no, f[1] AS bond_name,
  f[2] AS maturity_date, f[3] AS quote_date, f[4] AS buy_rate, f[5] AS sell_rate, f[6] AS buy_price,
  f[7] AS sell_price, f[8] AS base_price FROM good"""

PARSE_DECIMAL_COMMA_SQL = _with(FILE_LINES_CTE) + f"SELECT file_id, line_no, {_MEASURES} FROM scan"

PARSE_DAYFIRST_DATE_SQL = _with(FILE_LINES_CTE) + "SELECT file_id, line_no, maturity_date, quote_date FROM scan"

PROJECT_MEASURES_SQL = _with(FILE_LINES_CTE) + f"SELECT {_MEASURES} FROM scan"

CLASSIFY_ROWS_SQL = _with(FILE_LINES_CTE) + "SELECT file_id, line_no, bond_name, bond_class FROM classed"

SPLIT_BY_CLASS_SQL = _with(FILE_LINES_CTE) + f"SELECT file_id, line_no, bond_class, {_MEASURES} FROM wanted"

STAMP_SEQUENCE_TIME_SQL = _with(FILE_LINES_CTE) + (
    "SELECT file_id, line_no, bond_class, seq_at AS updated_at FROM stamped"
)

STAMP_BATCH_TIME_SQL = _with(FILE_LINES_CTE) + "SELECT file_id, line_no, bond_class, run_at AS updated_at FROM wanted"

BRONZE_INGEST_SQL = _with(FILE_LINES_CTE) + f"SELECT {_MEASURES}, bond_class, seq_at AS updated_at FROM stamped"

BRONZE_INGEST_QUOTE_BASIS_SQL = _with(FILE_LINES_CTE) + (
    f"SELECT {_MEASURES}, bond_class, run_at AS updated_at, maturity_date, quote_date FROM wanted"
)

def _bad_date(x: str) -> str:
    return f"({x} <> '' AND {_date(x)} IS NULL)"


def _bad_num(x: str) -> str:
    return f"({x} <> '' AND NOT regexp_matches(replace({x}, ',', '.'), {_DECIMAL}))"


_COLS = ["bond_name", "maturity_date", "quote_date", "buy_rate", "sell_rate", "buy_price", "sell_price", "base_price"]


def _bad(i: int) -> str:
    x = f"f[{i + 1}]"
    if i in (1, 2):
        return _bad_date(x)
    if i >= 3:
        return _bad_num(x)
    return "false"


SCHEMA_VALIDATE_SQL = _with(FILE_LINES_CTE) + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE f[{i + 1}] = '') AS n_null, "
    f"count(*) FILTER (WHERE {_bad(i)}) AS n_unparsable FROM good"
    for i, c in enumerate(_COLS)
)

QUARANTINE_INVALID_SQL = _with(FILE_LINES_CTE) + f"""
SELECT file_id, line_no, line, reason FROM (
  SELECT *, CASE
    WHEN NOT header_ok THEN 'header'
    WHEN len(f) <> 8 THEN 'field_count'
    WHEN {' OR '.join(_bad(i) for i in range(1, 8))} THEN 'unparsable'
    WHEN {' OR '.join(f"f[{i}] = ''" for i in range(1, 9))} THEN 'missing'
  END AS reason FROM flines
) r WHERE reason IS NOT NULL"""

FILE_HEADER_CHECK_SQL = _with(FILE_LINES_CTE) + """
SELECT i.file_id, i.header, i.header_ok, coalesce(c.n, 0) AS n_data_lines
FROM finfo i LEFT JOIN (SELECT file_id, count(*) AS n FROM quote_lines WHERE line_no > 1 GROUP BY file_id) c
USING (file_id)"""


# ---------------------------------------------------------------- export

def _jnum(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN '\"NaN\"'::JSON ELSE to_json({c}) END"


def _jdays(c: str) -> str:
    return f"to_json(CAST({c} - DATE '1970-01-01' AS BIGINT))"


def _jmillis(c: str) -> str:
    return f"to_json(CAST(floor(epoch_us({c}) / 1000) AS BIGINT))"


_BRONZE_JSON = (
    "json_object('load_id', load_id, "
    + ", ".join(f"'{m}', {_jnum(m)}" for m in _M)
    + f", 'bond_class', bond_class, 'updated_at', {_jmillis('updated_at')}, "
    f"'maturity_date', {_jdays('maturity_date')}, 'quote_date', {_jdays('quote_date')})"
)

_WINDOW = "updated_at > TIMESTAMP '2024-03-01 00:00:00' AND updated_at < TIMESTAMP '2024-03-08 00:00:00'"

_BRONZE_TOPIC = (
    "CASE upper(trim(bond_class)) WHEN 'IPCA' THEN 'quotes.bronze.ipca' "
    "WHEN 'PRE-FIXADOS' THEN 'quotes.bronze.pre' END"
)

INCREMENTAL_EXTRACT_SQL = f"SELECT * FROM bronze_quotes WHERE {_WINDOW} ORDER BY updated_at"

SNAPSHOT_EXTRACT_SQL = _with(SILVER_CTE, GOLD_CTE) + (
    "SELECT CAST(1 AS BIGINT) AS snapshot_id, * FROM gold UNION ALL SELECT CAST(2 AS BIGINT), * FROM gold"
)

JSON_ENCODE_SQL = f"SELECT CAST(NULL AS VARCHAR) AS key, CAST({_BRONZE_JSON} AS VARCHAR) AS value FROM bronze_quotes"

TOPIC_PUBLISH_SQL = f"""SELECT topic, key, value FROM (
  SELECT {_BRONZE_TOPIC} AS topic, CAST(NULL AS VARCHAR) AS key, CAST({_BRONZE_JSON} AS VARCHAR) AS value
  FROM bronze_quotes) t WHERE topic IS NOT NULL"""

BRONZE_INCREMENTAL_EXPORT_SQL = f"""SELECT topic, key, value FROM (
  SELECT {_BRONZE_TOPIC} AS topic, CAST(NULL AS VARCHAR) AS key, CAST({_BRONZE_JSON} AS VARCHAR) AS value
  FROM bronze_quotes WHERE {_WINDOW}) t WHERE topic IS NOT NULL"""

_GOLD_JSON = (
    f"json_object('base_date', {_jdays('base_date')}, 'bond_class', bond_class, 'n_records', n_records, "
    + ", ".join(f"'avg_{m}', avg_{m}" for m in _M)
    + ", 'avg_spread_pct', avg_spread_pct)"
)

GOLD_SNAPSHOT_EXPORT_SQL = _with(SILVER_CTE, GOLD_CTE) + f"""SELECT topic, snapshot_id, key, value FROM (
  SELECT CASE bond_class WHEN 'IPCA' THEN 'quotes.gold.ipca' WHEN 'PRE-FIXADOS' THEN 'quotes.gold.pre' END AS topic,
         s.snapshot_id, CAST(NULL AS VARCHAR) AS key, CAST({_GOLD_JSON} AS VARCHAR) AS value
  FROM gold, (SELECT CAST(1 AS BIGINT) AS snapshot_id UNION ALL SELECT CAST(2 AS BIGINT)) s) t
WHERE topic IS NOT NULL"""

_MARKS_CTE = """per_load AS (SELECT load_id, max(updated_at) AS mx FROM bronze_quotes GROUP BY load_id),
marks AS (
  SELECT load_id, max(mx) OVER (ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM per_load
)"""

RESUMABLE_EXTRACT_SQL = _with(_MARKS_CTE) + """SELECT b.* FROM bronze_quotes b JOIN marks m ON b.load_id = m.load_id
WHERE b.updated_at IS NOT NULL AND (m.mark IS NULL OR b.updated_at > m.mark)"""

EXTRACT_LOSS_AUDIT_SQL = _with(_MARKS_CTE) + """SELECT b.load_id, count(*) AS n_rows,
  count(*) FILTER (WHERE b.updated_at IS NOT NULL AND b.updated_at <= m.mark) AS n_missed,
  count(*) FILTER (WHERE b.updated_at IS NULL) AS n_null_stamp
FROM bronze_quotes b JOIN marks m ON b.load_id = m.load_id GROUP BY b.load_id"""


# ---------------------------------------------------------------- topics

_RECS_CTE = """recs AS (SELECT DISTINCT * FROM topic_records),
objs AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v FROM recs
)"""

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'HUGEINT', 'UHUGEINT', 'DOUBLE')"
_INTEGER_TYPES = "('BIGINT', 'UBIGINT', 'HUGEINT', 'UHUGEINT')"


def _jt(f: str) -> str:
    return f"json_type(v, '$.\"{f}\"')"


def _jget(f: str, kind: str) -> str:
    raw = f"json_extract(v, '$.\"{f}\"')"
    if kind == "number":
        return f"CASE WHEN {_jt(f)} IN {_NUMBER_TYPES} THEN CAST({raw} AS DOUBLE) END"
    if kind == "string":
        return f"CASE WHEN {_jt(f)} = 'VARCHAR' THEN json_extract_string(v, '$.\"{f}\"') END"
    if kind == "integer":
        return f"CASE WHEN {_jt(f)} IN {_INTEGER_TYPES} THEN CAST({raw} AS BIGINT) END"
    if kind == "millis":
        return f"CASE WHEN {_jt(f)} IN {_INTEGER_TYPES} THEN epoch_ms(CAST({raw} AS BIGINT)) END"
    if kind == "days":
        return f"CASE WHEN {_jt(f)} IN {_INTEGER_TYPES} THEN DATE '1970-01-01' + CAST({raw} AS INTEGER) END"
    raise ValueError(kind)


def _jconforms(f: str, kind: str) -> str:
    types = {"number": _NUMBER_TYPES, "string": "('VARCHAR')", "integer": _INTEGER_TYPES}[kind]
    return f"({_jt(f)} IS NULL OR {_jt(f)} = 'NULL' OR {_jt(f)} IN {types})"


_BRONZE_DECODE = [(m, "number") for m in _M] + [("bond_class", "string"), ("updated_at", "millis"),
                                                ("maturity_date", "days"), ("quote_date", "days")]
_DECLARED = [(m, "number") for m in _M] + [("bond_class", "string"), ("updated_at", "integer")]
_GOLD_DECODE = [("base_date", "days"), ("bond_class", "string"), ("n_records", "integer")] + [
    (f"avg_{m}", "number") for m in _M] + [("avg_spread_pct", "number")]

TOPIC_RECORD_DEDUP_SQL = "SELECT DISTINCT * FROM topic_records"

JSON_DECODE_SQL = _with(_RECS_CTE) + "SELECT topic, partition, \"offset\", " + ", ".join(
    f"{_jget(f, k)} AS {f}" for f, k in _BRONZE_DECODE
) + " FROM objs WHERE topic IN ('quotes.bronze.ipca', 'quotes.bronze.pre')"

SINK_SCHEMA_COMPAT_SQL = _with(_RECS_CTE) + f"""SELECT partition, "offset", accepted, """ + ", ".join(
    f"CASE WHEN accepted THEN {_jget(f, 'millis' if f == 'updated_at' else k)} END AS {f}" for f, k in _DECLARED
) + f""" FROM (SELECT *, coalesce(v IS NOT NULL AND {' AND '.join(_jconforms(f, k) for f, k in _DECLARED)}, false)
  AS accepted FROM objs WHERE topic = 'quotes.bronze.pre') a"""

TOPIC_SCHEMA_INFER_SQL = _with(_RECS_CTE) + """SELECT topic, field_name, CASE t
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
  count(*) AS n_records
FROM (SELECT topic, k AS field_name, json_type(v, '$."' || k || '"') AS t
      FROM (SELECT topic, v, unnest(json_keys(v)) AS k FROM objs WHERE v IS NOT NULL) e) x
GROUP BY ALL"""

_GOLD_RECS_CTE = _RECS_CTE + """,
gold_recs AS (
  SELECT topic, partition, "offset", published_at, value, """ + ", ".join(
    f"{_jget(f, k)} AS {f}" for f, k in _GOLD_DECODE
) + """ FROM objs WHERE topic IN ('quotes.gold.ipca', 'quotes.gold.pre')
),
gold_ok AS (SELECT * FROM gold_recs WHERE base_date IS NOT NULL AND bond_class IS NOT NULL)"""

_GOLD_FIELDS = ", ".join(f for f, _ in _GOLD_DECODE[2:])

GOLD_LATEST_SNAPSHOT_SQL = _with(_GOLD_RECS_CTE) + f"""SELECT base_date, bond_class, {_GOLD_FIELDS} FROM (
  SELECT *, row_number() OVER (PARTITION BY base_date, bond_class
                               ORDER BY published_at DESC, partition DESC, "offset" DESC) AS rn
  FROM gold_ok) r WHERE rn = 1"""

GOLD_CHANGE_FEED_SQL = _with(_GOLD_RECS_CTE) + f""",
snap_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, partition, published_at, base_date, bond_class
                                 ORDER BY "offset" DESC) AS rn FROM gold_ok) x WHERE rn = 1
),
snaps AS (SELECT DISTINCT topic, partition, published_at FROM snap_rows),
chain AS (
  SELECT topic, partition, published_at,
         lag(published_at) OVER (PARTITION BY topic, partition ORDER BY published_at) AS prev_at
  FROM snaps
),
cur AS (SELECT s.*, c.prev_at FROM snap_rows s JOIN chain c USING (topic, partition, published_at)),
prev AS (
  SELECT c.published_at AS at, s.* FROM snap_rows s JOIN chain c
    ON s.topic = c.topic AND s.partition = c.partition AND s.published_at = c.prev_at
)
SELECT coalesce(cur.topic, prev.topic) AS topic, coalesce(cur.partition, prev.partition) AS partition,
       coalesce(cur.published_at, prev.at) AS published_at,
       coalesce(cur.base_date, prev.base_date) AS base_date, coalesce(cur.bond_class, prev.bond_class) AS bond_class,
       CASE WHEN prev.topic IS NULL THEN 'insert' WHEN cur.topic IS NULL THEN 'delete' ELSE 'update' END AS change,
       cur.value AS value
FROM cur FULL OUTER JOIN prev
  ON cur.topic = prev.topic AND cur.partition = prev.partition AND cur.published_at = prev.at
 AND cur.base_date = prev.base_date AND cur.bond_class = prev.bond_class
WHERE prev.topic IS NULL OR cur.topic IS NULL OR NOT (""" + " AND ".join(
    f"cur.{f} IS NOT DISTINCT FROM prev.{f}" for f, _ in _GOLD_DECODE[2:]
) + ")"

_POSITIONS_CTE = """positions AS (
  SELECT sink_name, topic, partition, arg_max(next_offset, (committed_at, next_offset)) AS position
  FROM offset_commits GROUP BY ALL
)"""

SINK_RESUME_SQL = _with(_POSITIONS_CTE, "recs AS (SELECT DISTINCT * FROM topic_records)") + """
SELECT p.sink_name, r.topic, r.partition, r."offset", r.value
FROM recs r JOIN positions p ON r.topic = p.topic AND r.partition = p.partition
WHERE r."offset" >= p.position AND r.value IS NOT NULL"""

SINK_LAG_SQL = _with(_POSITIONS_CTE, 'offs AS (SELECT DISTINCT topic, partition, "offset" FROM topic_records)') + """
SELECT p.sink_name, p.topic, p.partition, p.position,
  coalesce((SELECT max(o."offset") + 1 FROM offs o WHERE o.topic = p.topic AND o.partition = p.partition), 0)
    AS end_offset,
  (SELECT count(*) FROM offs o WHERE o.topic = p.topic AND o.partition = p.partition AND o."offset" >= p.position)
    AS n_behind
FROM positions p"""

LAKE_RECONCILE_SQL = _with(_RECS_CTE) + f""",
src AS (
  SELECT upper(trim(bond_class)) AS bond_class, CAST(updated_at AS DATE) AS day, count(*) AS n_source
  FROM bronze_quotes WHERE updated_at IS NOT NULL AND upper(trim(bond_class)) IN ('IPCA', 'PRE-FIXADOS')
  GROUP BY ALL
),
tp AS (
  SELECT CASE topic WHEN 'quotes.bronze.ipca' THEN 'IPCA' ELSE 'PRE-FIXADOS' END AS bond_class,
         CAST({_jget('updated_at', 'millis')} AS DATE) AS day, count(*) AS n_topic
  FROM objs WHERE topic IN ('quotes.bronze.ipca', 'quotes.bronze.pre') AND {_jget('updated_at', 'millis')} IS NOT NULL
  GROUP BY ALL
)
SELECT coalesce(s.bond_class, t.bond_class) AS bond_class, coalesce(s.day, t.day) AS day,
       coalesce(n_source, 0) AS n_source, coalesce(n_topic, 0) AS n_topic,
       coalesce(n_source, 0) - coalesce(n_topic, 0) AS n_diff
FROM src s FULL OUTER JOIN tp t ON s.bond_class = t.bond_class AND s.day = t.day"""

JSON_LAKE_SINK_SQL = "SELECT topic, value FROM (SELECT DISTINCT * FROM topic_records) r WHERE value IS NOT NULL"

FILE_ROLLOVER_SQL = JSON_LAKE_SINK_SQL

PARTITIONED_LAKE_SINK_SQL = _with(SILVER_CTE, GOLD_CTE) + "SELECT * FROM gold"

LATE_ROW_AUDIT_SQL = """SELECT CAST(run_at AS DATE) AS run_day, count(*) AS n_files,
  count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(run_at) > 600000000) AS n_late,
  count(*) FILTER (WHERE landed_at IS NULL) AS n_unknown,
  CAST(floor(max(epoch_us(landed_at) - epoch_us(run_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM (SELECT DISTINCT * FROM quote_files) f GROUP BY ALL"""

STAMP_OVERFLOW_AUDIT_SQL = _with(FILE_LINES_CTE) + """SELECT file_id, bond_class, count(*) AS n_rows,
  count(*) FILTER (WHERE CAST(seq_at AS DATE) > CAST(run_at - INTERVAL 1 HOUR AS DATE)) AS n_next_day,
  count(*) FILTER (WHERE seq_at > run_at) AS n_future
FROM stamped GROUP BY ALL"""

# Queries whose value column holds JSON text: compare the parsed objects.
JSON_VALUED = {
    "json_encode", "topic_publish", "bronze_incremental_export", "gold_snapshot_export", "gold_change_feed",
    "json_lake_sink", "file_rollover", "topic_lake_sink", "lake_export",
}

TOPIC_SUBSCRIBE_SQL = "SELECT DISTINCT * FROM topic_records WHERE topic = 'quotes.bronze.pre'"

TOPIC_LAKE_SINK_SQL = _with(_RECS_CTE) + "SELECT topic, value FROM objs WHERE v IS NOT NULL"

STREAMING_BRONZE_INGEST_SQL = BRONZE_INGEST_SQL

STREAMING_GOLD_DAILY_SQL = GOLD_DAILY_METRICS_SQL

QUOTE_REPEAT_AUDIT_SQL = _with(FILE_LINES_CTE) + f"""SELECT f.bond_class, f.maturity_date, f.quote_date,
  f.n_files, f.n_rows, v.n_versions, f.first_run_at, f.last_run_at
FROM (SELECT bond_class, maturity_date, quote_date, count(DISTINCT file_id) AS n_files, count(*) AS n_rows,
             min(run_at) AS first_run_at, max(run_at) AS last_run_at FROM wanted GROUP BY ALL) f
JOIN (SELECT bond_class, maturity_date, quote_date, count(*) AS n_versions
      FROM (SELECT DISTINCT bond_class, maturity_date, quote_date, {_MEASURES} FROM wanted) d GROUP BY ALL) v
  ON f.bond_class IS NOT DISTINCT FROM v.bond_class AND f.maturity_date IS NOT DISTINCT FROM v.maturity_date
 AND f.quote_date IS NOT DISTINCT FROM v.quote_date"""

LAKE_EXPORT_SQL = _with(SILVER_CTE, GOLD_CTE) + f"""SELECT topic, value FROM (
  SELECT {_BRONZE_TOPIC} AS topic, CAST({_BRONZE_JSON} AS VARCHAR) AS value FROM bronze_quotes
  WHERE updated_at IS NOT NULL) b WHERE topic IS NOT NULL
UNION ALL
SELECT topic, value FROM (
  SELECT CASE bond_class WHEN 'IPCA' THEN 'quotes.gold.ipca' WHEN 'PRE-FIXADOS' THEN 'quotes.gold.pre' END AS topic,
         CAST({_GOLD_JSON} AS VARCHAR) AS value FROM gold) g WHERE topic IS NOT NULL"""

GOLD_EXPORT_RECONCILE_SQL = _with(_GOLD_RECS_CTE, SILVER_CTE, GOLD_CTE) + """,
latest AS (
  SELECT base_date, bond_class, n_records AS n_exported, avg_buy_rate AS e_buy FROM (
    SELECT *, row_number() OVER (PARTITION BY base_date, bond_class
                                 ORDER BY published_at DESC, partition DESC, "offset" DESC) AS rn
    FROM gold_ok) r WHERE rn = 1
),
cur AS (SELECT base_date, bond_class, n_records AS n_current, avg_buy_rate AS c_buy FROM gold
        WHERE bond_class IN ('IPCA', 'PRE-FIXADOS'))
SELECT coalesce(l.base_date, c.base_date) AS base_date, coalesce(l.bond_class, c.bond_class) AS bond_class,
       coalesce(n_exported, 0) AS n_exported, coalesce(n_current, 0) AS n_current,
       coalesce(n_current, 0) - coalesce(n_exported, 0) AS n_diff, c_buy - e_buy AS buy_rate_diff
FROM latest l FULL OUTER JOIN cur c ON l.base_date = c.base_date AND l.bond_class = c.bond_class"""


# ---------------------------------------------------------------- bonds

def _canonical(c: str) -> str:
    folded = f"upper(strip_accents(trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(160))))"
    return f"CASE WHEN {folded} IN ('IPCA', 'PRE-FIXADOS') THEN {folded} END"


_QUOTES_CTE = f"""quotes AS (
  SELECT * REPLACE ({_canonical('bond_class')} AS bond_class) FROM bronze_quotes
  WHERE {_complete(_M + ['load_id', 'bond_class', 'updated_at', 'maturity_date', 'quote_date'], _M)}
),
versions AS (
  SELECT DISTINCT ON (bond_class, maturity_date, quote_date, updated_at) * FROM quotes WHERE bond_class IS NOT NULL
  ORDER BY bond_class, maturity_date, quote_date, updated_at, {', '.join(f'{m} DESC' for m in _M)}
),
standing AS (
  SELECT DISTINCT ON (bond_class, maturity_date, quote_date) * FROM versions
  ORDER BY bond_class, maturity_date, quote_date, updated_at DESC
)"""

_POINTS_CTE = f"""points AS (
  SELECT base_date, {_canonical('bond_class')} AS bond_class, maturity_date, avg(buy_rate) AS rate
  FROM silver_q WHERE buy_rate <> 0 GROUP BY ALL HAVING {_canonical('bond_class')} IS NOT NULL
)"""

CLASS_VARIANT_AUDIT_SQL = f"""SELECT *, coalesce(bond_class = canonical_class, false) AS is_exact
FROM (SELECT bond_class, count(*) AS n_rows, {_canonical('bond_class')} AS canonical_class FROM bronze_quotes GROUP BY bond_class) g"""

BOND_DAILY_MOVES_SQL = _with(_QUOTES_CTE) + """SELECT bond_class, maturity_date, quote_date, buy_rate, base_price,
  lag(quote_date) OVER w AS prev_quote_date, buy_rate - lag(buy_rate) OVER w AS buy_rate_change,
  100 * (base_price - lag(base_price) OVER w) / nullif(lag(base_price) OVER w, 0) AS base_price_change_pct
FROM standing WINDOW w AS (PARTITION BY bond_class, maturity_date ORDER BY quote_date)"""

QUOTE_HISTORY_SQL = _with(_QUOTES_CTE) + f""",
changed AS (
  SELECT * FROM versions WINDOW w AS (PARTITION BY bond_class, maturity_date, quote_date ORDER BY updated_at)
  QUALIFY lag(updated_at) OVER w IS NULL OR {' OR '.join(f'{m} <> lag({m}) OVER w' for m in _M)}
)
SELECT bond_class, maturity_date, quote_date, updated_at AS valid_from,
  lead(updated_at) OVER (PARTITION BY bond_class, maturity_date, quote_date ORDER BY updated_at) AS valid_to, {_MEASURES}
FROM changed"""

YIELD_CURVE_SQL = _with(SILVER_QUOTE_CTE, _POINTS_CTE) + """,
terms AS (SELECT unnest([730, 1825, 3650]) AS term_days),
terminated AS (SELECT *, maturity_date - base_date AS x FROM points),
sides AS (
  SELECT base_date, bond_class, term_days,
    max(x) FILTER (WHERE x <= term_days) AS lo, arg_max(rate, x) FILTER (WHERE x <= term_days) AS lo_rate,
    min(x) FILTER (WHERE x >= term_days) AS hi, arg_min(rate, x) FILTER (WHERE x >= term_days) AS hi_rate
  FROM terminated CROSS JOIN terms GROUP BY ALL
)
SELECT base_date, bond_class, term_days,
  CASE WHEN lo = hi THEN lo_rate ELSE lo_rate + (hi_rate - lo_rate) * (term_days - lo) / (hi - lo) END AS rate
FROM sides WHERE lo IS NOT NULL AND hi IS NOT NULL"""


def _rate_at(c: str) -> str:
    side = lambda pick, op: (f"(SELECT {pick}({{}}, p.maturity_date) FROM points p WHERE p.bond_class = '{c}' "
                             f"AND p.base_date = d.base_date AND p.maturity_date {op} d.maturity_date)")
    low, high = side("arg_max", "<="), side("arg_min", ">=")
    return (f"(SELECT CASE WHEN lo = hi THEN lr ELSE lr + (hr - lr) * (d.maturity_date - lo) / (hi - lo) END FROM (SELECT "
            f"{low.format('p.maturity_date')} AS lo, {low.format('p.rate')} AS lr, "
            f"{high.format('p.maturity_date')} AS hi, {high.format('p.rate')} AS hr) s)")


BREAKEVEN_INFLATION_SQL = _with(SILVER_QUOTE_CTE, _POINTS_CTE) + f""",
rated AS (
  SELECT base_date, maturity_date, {_rate_at('PRE-FIXADOS')} AS nominal_rate, {_rate_at('IPCA')} AS real_rate
  FROM (SELECT DISTINCT base_date, maturity_date FROM points) d
)
SELECT *, 100 * ((100 + nominal_rate) / nullif(100 + real_rate, 0) - 1) AS breakeven_pct
FROM rated WHERE nominal_rate IS NOT NULL AND real_rate IS NOT NULL"""

HOLDING_RETURNS_SQL = _with(_QUOTES_CTE) + """,
priced AS (SELECT * FROM standing WHERE buy_price <> 0 AND sell_price <> 0),
sold AS (
  SELECT b.bond_class, b.maturity_date, b.quote_date, h.holding_days, b.buy_price,
    min(s.quote_date) AS sale_date, arg_min(s.sell_price, s.quote_date) AS sell_price
  FROM priced b CROSS JOIN (SELECT unnest([30, 180, 365]) AS holding_days) h
  JOIN priced s ON s.bond_class = b.bond_class AND s.maturity_date = b.maturity_date AND s.quote_date >= b.quote_date + h.holding_days
  GROUP BY ALL
)
SELECT *, 100 * (sell_price - buy_price) / buy_price AS return_pct FROM sold"""


# ---------------------------------------------------------------- repairs

EXTRACT_MARK_LOG_SQL = _with(_MARKS_CTE) + """SELECT b.load_id, m.mark AS mark_before,
  greatest(m.mark, max(b.updated_at)) AS mark_after,
  count(*) FILTER (WHERE b.updated_at IS NOT NULL AND (m.mark IS NULL OR b.updated_at > m.mark)) AS n_exported
FROM bronze_quotes b JOIN marks m ON b.load_id = m.load_id GROUP BY b.load_id, m.mark"""

EXPORT_GAP_BACKFILL_SQL = _with(_MARKS_CTE) + """SELECT b.* FROM bronze_quotes b JOIN marks m ON b.load_id = m.load_id
WHERE b.updated_at IS NULL OR b.updated_at <= m.mark"""

LAKE_RESTORE_SQL = _with(_RECS_CTE) + ", exported AS (SELECT " + ", ".join(
    f"{_jget(f, k)} AS {f}" for f, k in _BRONZE_DECODE
) + " FROM objs WHERE v IS NOT NULL AND topic IN ('quotes.bronze.ipca', 'quotes.bronze.pre')),\n" + (
    SILVER_CTE.replace("FROM bronze_quotes", "FROM exported") + ",\n" + GOLD_CTE
) + "\nSELECT * FROM gold ORDER BY base_date, bond_class"

SINK_CATCH_UP_SQL = _with(_POSITIONS_CTE) + """,
offs AS (SELECT topic, partition, "offset" AS o, bool_or(value IS NOT NULL) AS filled FROM topic_records GROUP BY ALL),
ranked AS (
  SELECT p.sink_name, p.topic, p.partition, o, filled,
    row_number() OVER w <= count(*) OVER (PARTITION BY p.sink_name, p.topic, p.partition) // 2 AS early
  FROM positions p JOIN offs r ON r.topic = p.topic AND r.partition = p.partition AND r.o >= p.position
  WINDOW w AS (PARTITION BY p.sink_name, p.topic, p.partition ORDER BY o)
),
halves AS (
  SELECT p.*, max(o) FILTER (WHERE early) + 1 AS mid, max(o) FILTER (WHERE NOT early) + 1 AS fin,
    count(o) FILTER (WHERE early) AS n1, count(o) FILTER (WHERE NOT early) AS n2,
    count(o) FILTER (WHERE early AND filled) AS w1, count(o) FILTER (WHERE NOT early AND filled) AS w2
  FROM positions p LEFT JOIN ranked USING (sink_name, topic, partition) GROUP BY ALL
)
SELECT 1 AS run, sink_name, topic, partition, position AS from_offset, coalesce(mid, position) AS next_offset,
  n1 AS n_read, w1 AS n_written FROM halves
UNION ALL
SELECT 2, sink_name, topic, partition, coalesce(mid, position), coalesce(fin, mid, position), n2, w2 FROM halves"""


def _by_name(header: str) -> str:
    return f"f[list_position(names, lower('{header}'))]"


REJECTED_FILE_RELOAD_SQL = _with(FILE_LINES_CTE) + f""",
named AS (
  SELECT file_id, run_at, string_split(lower(header), ';') AS names FROM finfo
  WHERE NOT header_ok AND list_sort(string_split(lower(header), ';')) = list_sort(string_split(lower('{_HEADER}'), ';'))
),
fields AS (SELECT file_id, line_no, run_at, f, names FROM flines JOIN named USING (file_id, run_at) WHERE len(f) = 8),
labelled AS (
  SELECT *, CASE {_by_name('Tipo Titulo')} WHEN 'Tesouro IPCA+' THEN 'IPCA' WHEN 'Tesouro Prefixado' THEN 'PRE-FIXADOS' END AS bond_class
  FROM fields
)
SELECT file_id, line_no, {_num(_by_name('Taxa Compra Manha'))} AS buy_rate, {_num(_by_name('Taxa Venda Manha'))} AS sell_rate,
  {_num(_by_name('PU Compra Manha'))} AS buy_price, {_num(_by_name('PU Venda Manha'))} AS sell_price,
  {_num(_by_name('PU Base Manha'))} AS base_price, bond_class,
  run_at - INTERVAL 1 HOUR
  + to_microseconds(100000 * (row_number() OVER (PARTITION BY file_id, bond_class ORDER BY line_no) - 1)) AS updated_at
FROM labelled WHERE bond_class IS NOT NULL"""
