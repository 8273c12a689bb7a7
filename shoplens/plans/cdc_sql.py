"""Plain SQL statements of what the change-log jobs compute, for cross-checking.

They run on DuckDB over the input tables registered as views.  The replica is
stated as "each cell's latest write after its row's latest delete", the closed
form of applying the log in order.
"""

# Change records checked in order; ``reason`` is null for applicable changes.
CHECKED_CHANGES = r"""
WITH parsed AS (
  SELECT partition, "offset", value,
         CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
              THEN value::JSON END AS v
  FROM change_messages
), dec AS (
  SELECT *, v ->> 'eventType' AS event_type,
         v ->> 'dbName' AS db, v ->> 'tableName' AS tb,
         regexp_extract(v ->> 'logFileName', '([0-9]+)$', 1) AS file_digits,
         v -> 'columnValueList' AS cols
  FROM parsed
), checked AS (
  SELECT *,
    CASE WHEN v IS NULL THEN 'not_object'
         WHEN event_type IS NULL OR event_type NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'bad_event'
         WHEN json_type(v -> 'dbName') IS DISTINCT FROM 'VARCHAR'
           OR json_type(v -> 'tableName') IS DISTINCT FROM 'VARCHAR' THEN 'no_table'
         WHEN coalesce(file_digits, '') = ''
           OR json_type(v -> 'logFileOffset') NOT IN ('UBIGINT', 'BIGINT') THEN 'bad_position'
         WHEN json_type(cols) IS DISTINCT FROM 'ARRAY' OR json_array_length(cols) = 0 THEN 'no_columns'
         WHEN (cols -> 0) ->> 'columnValue' IS NULL THEN 'no_key'
    END AS reason
  FROM dec
)
"""

CHANGE_REJECTS = CHECKED_CHANGES + """
SELECT partition, "offset", reason, value FROM checked WHERE reason IS NOT NULL
"""

_MUTATIONS = CHECKED_CHANGES + r"""
, valid AS (
  SELECT DISTINCT value, 'mysql.' || db || '.' || tb AS table_name,
         (cols -> 0) ->> 'columnValue' AS row_key,
         CAST(file_digits AS BIGINT) AS log_file_number,
         CAST(v ->> 'logFileOffset' AS BIGINT) AS log_file_offset,
         event_type, cols
  FROM checked WHERE reason IS NULL
), items AS (
  SELECT table_name, row_key, log_file_number, log_file_offset, event_type AS op,
         unnest(from_json(cols, '[{"columnName":"VARCHAR","columnValue":"VARCHAR","isValid":"BOOLEAN"}]')) AS c
  FROM valid WHERE event_type <> 'DELETE'
), mutations AS (
  SELECT table_name, row_key, log_file_number, log_file_offset, op,
         c.columnName AS col_name, c.columnValue AS col_value
  FROM items
  WHERE c.columnValue IS NOT NULL AND c.columnName IS NOT NULL
    AND (op = 'INSERT' OR coalesce(c.isValid, false))
  UNION ALL
  SELECT table_name, row_key, log_file_number, log_file_offset, 'DELETE', '', ''
  FROM valid WHERE event_type = 'DELETE'
)
"""

CHANGE_MUTATIONS = _MUTATIONS + """
SELECT table_name, row_key, log_file_number, log_file_offset, op, col_name, col_value
FROM mutations
"""


def _fold(log_cte: str) -> str:
    return log_cte + """
, dels AS (
  SELECT table_name, row_key, log_file_number AS del_file, log_file_offset AS del_offset
  FROM log WHERE op = 'DELETE'
  QUALIFY row_number() OVER (PARTITION BY table_name, row_key
                             ORDER BY log_file_number DESC, log_file_offset DESC) = 1
), cells AS (
  SELECT * FROM log WHERE op <> 'DELETE'
  QUALIFY row_number() OVER (PARTITION BY table_name, row_key, col_name
                             ORDER BY log_file_number DESC, log_file_offset DESC) = 1
)
SELECT c.table_name, c.row_key, c.col_name, c.col_value
FROM cells c LEFT JOIN dels d USING (table_name, row_key)
WHERE d.del_file IS NULL OR c.log_file_number > d.del_file
   OR (c.log_file_number = d.del_file AND c.log_file_offset > d.del_offset)
"""


REPLICA_FROM_CHANGES = _fold(_MUTATIONS + ", log AS (SELECT * FROM mutations)")

_WITH_STORED = _MUTATIONS + """
, log AS (
  SELECT * FROM mutations
  UNION ALL
  SELECT DISTINCT table_name, row_key, -1, -1, 'STORED', col_name, col_value
  FROM replica_cells WHERE col_value IS NOT NULL
)
"""

REPLICA_FROM_STORED_AND_CHANGES = _fold(_WITH_STORED)

# Changes up to offset 50000 of the file midway between the log's first and last.
REPLICA_AT_MIDDLE_OF_LOG = _fold(_WITH_STORED.replace(", log AS (", ", every AS (") + """
, middle AS (SELECT (min(log_file_number) + max(log_file_number)) // 2 AS file FROM valid
), log AS (
  SELECT every.* FROM every, middle
  WHERE log_file_number < file OR (log_file_number = file AND log_file_offset <= 50000)
)
""")

ORDER_REPLICA_PAY_METHOD_REPORT = _WITH_STORED + r"""
, dels AS (
  SELECT table_name, row_key, log_file_number AS del_file, log_file_offset AS del_offset
  FROM log WHERE op = 'DELETE'
  QUALIFY row_number() OVER (PARTITION BY table_name, row_key
                             ORDER BY log_file_number DESC, log_file_offset DESC) = 1
), cells AS (
  SELECT * FROM log WHERE op <> 'DELETE'
  QUALIFY row_number() OVER (PARTITION BY table_name, row_key, col_name
                             ORDER BY log_file_number DESC, log_file_offset DESC) = 1
), replica AS (
  SELECT c.row_key, c.col_name, c.col_value
  FROM cells c LEFT JOIN dels d USING (table_name, row_key)
  WHERE c.table_name = 'mysql.shop.order_record'
    AND (d.del_file IS NULL OR c.log_file_number > d.del_file
         OR (c.log_file_number = d.del_file AND c.log_file_offset > d.del_offset))
), orders AS (
  SELECT row_key,
         max(col_value) FILTER (WHERE col_name = 'payMethod') AS pay_method,
         max(col_value) FILTER (WHERE col_name = 'payAmount') AS pay_text,
         max(col_value) FILTER (WHERE col_name = 'payTime') AS time_text
  FROM replica GROUP BY row_key
), typed AS (
  SELECT pay_method,
         TRY_CAST(TRY_CAST(pay_text AS DOUBLE) AS DECIMAL(28,2)) AS pay_amount,
         TRY_STRPTIME(substr(time_text, 1, 19), '%Y-%m-%d %H:%M:%S') AS pay_time,
         length(substr(time_text, 1, 19)) AS time_len
  FROM orders
), usable AS (
  SELECT pay_method, pay_amount, strftime(pay_time, '%Y%m%d') AS day,
         strftime(pay_time, '%Y%m') AS month, strftime(pay_time, '%Y') AS year
  FROM typed WHERE pay_time IS NOT NULL AND time_len = 19 AND pay_amount IS NOT NULL
)
SELECT pay_method, grain, period, count(*)::BIGINT AS order_count,
       sum(pay_amount)::DOUBLE AS total_money
FROM (
  SELECT pay_method, 'day' AS grain, day AS period, pay_amount FROM usable
  UNION ALL SELECT pay_method, 'month', month, pay_amount FROM usable
  UNION ALL SELECT pay_method, 'year', year, pay_amount FROM usable
) GROUP BY ALL
"""

# Report rows that the change log alters: the report with all changes against the one without.
_REPORT_BEFORE = ORDER_REPLICA_PAY_METHOD_REPORT.replace(
    "FROM log WHERE op <> 'DELETE'", "FROM log WHERE op = 'STORED'") \
    .replace("FROM log WHERE op = 'DELETE'", "FROM log WHERE false")
PAY_METHOD_REPORT_CHANGES = f"""
SELECT coalesce(n.pay_method, o.pay_method) AS pay_method,
       coalesce(n.grain, o.grain) AS grain, coalesce(n.period, o.period) AS period,
       coalesce(o.order_count, 0) AS old_order_count,
       coalesce(o.total_money, 0) AS old_total_money, coalesce(n.order_count, 0) AS order_count,
       coalesce(n.total_money, 0) AS total_money
FROM ({_REPORT_BEFORE}) o FULL JOIN ({ORDER_REPLICA_PAY_METHOD_REPORT}) n
  ON o.pay_method IS NOT DISTINCT FROM n.pay_method AND o.grain = n.grain AND o.period = n.period
WHERE o.order_count IS DISTINCT FROM n.order_count OR o.total_money IS DISTINCT FROM n.total_money
"""

REPLICA_SCAN_ORDERS = """
SELECT row_key, to_json(coalesce(
         map_from_entries(list({'k': col_name, 'v': col_value}) FILTER (WHERE col_value IS NOT NULL)),
         MAP {})) AS cells
FROM (SELECT DISTINCT row_key, col_name, col_value FROM replica_cells
      WHERE table_name = 'mysql.shop.order_record')
GROUP BY row_key
"""

# One change record per row image of the kept binlog entries (default pattern: all).
BINLOG_CHANGE_RECORDS = """
WITH ranked AS (
  SELECT *, dense_rank() OVER (ORDER BY poll_seq) AS empty_count FROM binlog_entries
), kept AS (
  SELECT * FROM ranked
  WHERE entry_type = 'ROWDATA' AND regexp_full_match(db_name || '.' || table_name, '.*')
), images AS (
  SELECT *, unnest(range(len(rows))) AS row_index FROM kept
), picked AS (
  SELECT *, CASE WHEN event_type = 'DELETE' THEN rows[row_index + 1].before
                 ELSE rows[row_index + 1].after END AS image
  FROM images
)
SELECT log_file_name, log_file_offset, row_index::INTEGER AS row_index,
       to_json({'db': db_name, 'table': table_name, 'key': image[1].value}) AS key,
       to_json({'emptyCount': empty_count::BIGINT, 'logFileName': log_file_name,
                'logFileOffset': log_file_offset, 'dbName': db_name, 'tableName': table_name,
                'eventType': event_type, 'timestamp': execute_ms,
                'columnValueList': list_transform(image, lambda c: {'columnName': c.name,
                    'columnValue': c.value, 'isValid': c.updated})}) AS value
FROM picked
"""

# The binlog applied in log order, changes of one entry in the order of its rows.
REPLICA_FROM_BINLOG = """
WITH changes AS (
  SELECT 'mysql.' || db_name || '.' || table_name AS table_name, event_type AS op,
         TRY_CAST(regexp_extract(log_file_name, '([0-9]+)$', 1) AS BIGINT) AS log_file,
         log_file_offset, unnest(range(len(rows))) AS i, rows
  FROM binlog_entries
  WHERE entry_type = 'ROWDATA' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
), images AS (
  SELECT table_name, op, (log_file, log_file_offset, i) AS place,
         CASE WHEN op = 'DELETE' THEN rows[i + 1].before ELSE rows[i + 1].after END AS image
  FROM changes WHERE log_file IS NOT NULL
), valid AS (
  SELECT *, image[1].value AS row_key FROM images WHERE image[1].value IS NOT NULL
), writes AS (
  SELECT table_name, row_key, op, place, unnest(image) AS cell FROM valid WHERE op <> 'DELETE'
), cells AS (
  SELECT table_name, row_key, cell.name AS col_name, max(place) AS place,
         arg_max(cell.value, place) AS col_value
  FROM writes
  WHERE cell.name IS NOT NULL AND cell.value IS NOT NULL AND (op = 'INSERT' OR coalesce(cell.updated, false))
  GROUP BY ALL
), deletes AS (
  SELECT table_name, row_key, max(place) AS deleted FROM valid WHERE op = 'DELETE' GROUP BY ALL
)
SELECT table_name, row_key, col_name, col_value
FROM cells LEFT JOIN deletes USING (table_name, row_key)
WHERE deleted IS NULL OR place > deleted
"""

# Every change of a row is paired with the row's latest delete before it and the first after it.
REPLICA_HISTORY = """
WITH changes AS (
  SELECT DISTINCT 'mysql.' || db_name || '.' || table_name AS table_name, event_type AS op, execute_ms,
         TRY_CAST(regexp_extract(log_file_name, '([0-9]+)$', 1) AS BIGINT) AS log_file,
         log_file_offset, unnest(range(len(rows))) AS i, rows
  FROM binlog_entries
  WHERE entry_type = 'ROWDATA' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
), images AS (
  SELECT table_name, op, execute_ms, (log_file, log_file_offset, i) AS place,
         CASE WHEN op = 'DELETE' THEN rows[i + 1].before ELSE rows[i + 1].after END AS image
  FROM changes WHERE log_file IS NOT NULL
), valid AS (
  SELECT *, image[1].value AS row_key,
         max(CASE WHEN op = 'DELETE' THEN place END) OVER earlier AS begun,
         arg_min(CASE WHEN op = 'DELETE' THEN execute_ms END, CASE WHEN op = 'DELETE' THEN place END)
           OVER later AS deleted_ms
  FROM images WHERE image[1].value IS NOT NULL
  WINDOW earlier AS (PARTITION BY table_name, image[1].value ORDER BY place),
         later AS (PARTITION BY table_name, image[1].value ORDER BY place
                   ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), cells AS (
  SELECT *, unnest(image) AS cell FROM valid WHERE op <> 'DELETE'
), writes AS (
  SELECT table_name, row_key, cell.name AS col_name, cell.value AS col_value, place, begun, deleted_ms, execute_ms
  FROM cells
  WHERE cell.name IS NOT NULL AND cell.value IS NOT NULL AND (op = 'INSERT' OR coalesce(cell.updated, false))
), starts AS (
  SELECT * FROM writes
  WINDOW w AS (PARTITION BY table_name, row_key, col_name ORDER BY place)
  QUALIFY lag(place) OVER w IS NULL OR lag(begun) OVER w IS DISTINCT FROM begun OR lag(col_value) OVER w <> col_value
)
SELECT table_name, row_key, col_name, row_number() OVER w AS version, col_value, execute_ms AS valid_from_ms,
       CASE WHEN lead(place) OVER w IS NOT NULL AND lead(begun) OVER w IS NOT DISTINCT FROM begun
            THEN lead(execute_ms) OVER w ELSE deleted_ms END AS valid_to_ms
FROM starts WINDOW w AS (PARTITION BY table_name, row_key, col_name ORDER BY place)
"""
