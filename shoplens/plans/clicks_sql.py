"""Plain SQL statements of what the click jobs compute, for cross-checking.

They run on DuckDB over the input tables registered as views under their table
names, and state each result directly (``lag``, ``count(DISTINCT ...)``) rather
than the way the Spark jobs split the work.
"""

# Click records, one per (partition, offset), with the envelope ``e`` and click
# ``m`` when they are JSON objects.
DECODED_CLICKS = r"""
WITH dedup AS (
  SELECT * FROM click_messages
  QUALIFY row_number() OVER (PARTITION BY partition, "offset" ORDER BY broker_ts) = 1
), env AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
                 THEN value::JSON END AS e
  FROM dedup
), msg AS (
  SELECT *, CASE json_type(e -> 'message')
              WHEN 'OBJECT' THEN e -> 'message'
              WHEN 'VARCHAR' THEN CASE WHEN json_valid(e ->> 'message')
                                        AND json_type((e ->> 'message')::JSON) = 'OBJECT'
                                       THEN (e ->> 'message')::JSON END
            END AS m
  FROM env
), checked AS (
  SELECT *,
    CASE WHEN e IS NULL THEN 'not_object'
         WHEN m IS NULL THEN 'bad_message'
         WHEN m ->> 'userID' IS NULL THEN 'no_user'
         WHEN m ->> 'channelID' IS NULL THEN 'no_channel'
         WHEN NOT coalesce(regexp_full_match(e ->> 'count', '-?[0-9]+')
                           AND TRY_CAST(e ->> 'count' AS BIGINT) IS NOT NULL, false) THEN 'bad_count'
         WHEN NOT coalesce(regexp_full_match(e ->> 'timestamp', '[0-9]+')
                           AND TRY_CAST(e ->> 'timestamp' AS BIGINT) IS NOT NULL, false) THEN 'bad_timestamp'
    END AS reason
  FROM msg
)
"""

CLICK_REJECTS = DECODED_CLICKS + """
SELECT partition, "offset", reason, value FROM checked WHERE reason IS NOT NULL
"""

# Valid click records with the fields the jobs use.
VALID_CLICKS = DECODED_CLICKS + r"""
, clicks AS (
  SELECT partition, "offset", epoch_us(broker_ts) AS arrival_us,
         m ->> 'userID' AS user_id, m ->> 'channelID' AS channel_id,
         m ->> 'categoryID' AS category_id, m ->> 'produceID' AS product_id,
         m ->> 'country' AS country, m ->> 'province' AS province, m ->> 'city' AS city,
         m ->> 'network' AS network, m ->> 'source' AS source,
         m ->> 'browserType' AS browser_type,
         TRY_CAST(m ->> 'entryTime' AS BIGINT) AS entry_time,
         TRY_CAST(m ->> 'leaveTime' AS BIGINT) AS leave_time,
         CAST(e ->> 'count' AS BIGINT) AS count,
         CAST(e ->> 'timestamp' AS BIGINT) AS event_ms
  FROM checked WHERE reason IS NULL
)
"""

_PERIODS = r"""
  strftime(make_timestamp(event_ms * 1000), '%Y%m%d%H') AS hour,
  strftime(make_timestamp(event_ms * 1000), '%Y%m%d') AS day,
  strftime(make_timestamp(event_ms * 1000), '%Y%m') AS month
"""


def _flags_sql(order: str, stored: bool = False) -> str:
    previous = "lag(event_ms) OVER w"
    source = "clicks"
    if stored:
        previous = f"coalesce({previous}, s.stored_ms)"
        source = """clicks LEFT JOIN (
            SELECT user_id, channel_id, max(TRY_CAST(last_visited AS BIGINT)) AS stored_ms
            FROM visit_history
            WHERE user_id IS NOT NULL AND channel_id IS NOT NULL
              AND regexp_full_match(last_visited, '[0-9]+')
              AND TRY_CAST(last_visited AS BIGINT) IS NOT NULL
            GROUP BY ALL) s USING (user_id, channel_id)"""
    return VALID_CLICKS + f"""
, prev AS (
  SELECT *, {previous} AS p_ms FROM {source}
  WINDOW w AS (PARTITION BY user_id, channel_id ORDER BY {order})
), periods AS (
  SELECT *, {_PERIODS},
         strftime(make_timestamp(p_ms * 1000), '%Y%m%d%H') AS p_hour,
         strftime(make_timestamp(p_ms * 1000), '%Y%m%d') AS p_day,
         strftime(make_timestamp(p_ms * 1000), '%Y%m') AS p_month
  FROM prev
), flagged AS (
  SELECT *, CASE WHEN p_ms IS NULL THEN 1 ELSE 0 END AS is_new,
         CASE WHEN p_ms IS NULL OR hour > p_hour THEN 1 ELSE 0 END AS is_hour_new,
         CASE WHEN p_ms IS NULL OR day > p_day THEN 1 ELSE 0 END AS is_day_new,
         CASE WHEN p_ms IS NULL OR month > p_month THEN 1 ELSE 0 END AS is_month_new
  FROM periods
)
"""


_EVENT = 'event_ms, arrival_us, partition, "offset"'
_ARRIVAL = 'arrival_us, partition, "offset"'
EVENT_FLAGS = _flags_sql(_EVENT)
ARRIVAL_FLAGS = _flags_sql(_ARRIVAL)
EVENT_FLAGS_WITH_STORED = _flags_sql(_EVENT, stored=True)
ARRIVAL_FLAGS_WITH_STORED = _flags_sql(_ARRIVAL, stored=True)

_FLAG_COLS = 'partition, "offset", user_id, channel_id, event_ms, is_new, is_hour_new, ' \
             'is_day_new, is_month_new'

VISITOR_FLAGS_BY_EVENT_TIME = EVENT_FLAGS + f"SELECT {_FLAG_COLS} FROM flagged"
VISITOR_FLAGS_BY_ARRIVAL = ARRIVAL_FLAGS + f"SELECT {_FLAG_COLS} FROM flagged"
VISITOR_FLAGS_AFTER_STORED_HISTORY = EVENT_FLAGS_WITH_STORED + f"SELECT {_FLAG_COLS} FROM flagged"

_WIDE_COLS = """partition, "offset", user_id, channel_id, category_id, product_id, country,
  province, city, network, source, browser_type, entry_time, leave_time, count, event_ms,
  coalesce(country, 'null') || coalesce(province, 'null') || coalesce(city, 'null') AS address,
  hour, day, month, is_new, is_hour_new, is_day_new, is_month_new"""

WIDE_CLICKS_BY_EVENT_TIME = EVENT_FLAGS + f"SELECT {_WIDE_COLS} FROM flagged"
WIDE_CLICKS_BY_ARRIVAL_AFTER_STORED_HISTORY = \
    ARRIVAL_FLAGS_WITH_STORED + f"SELECT {_WIDE_COLS} FROM flagged"

_GRAIN_ROWS = """
  SELECT channel_id, 'hour' AS grain, hour AS period, count, is_new, is_hour_new AS flag, user_id FROM flagged
  UNION ALL
  SELECT channel_id, 'day', day, count, is_new, is_day_new, user_id FROM flagged
  UNION ALL
  SELECT channel_id, 'month', month, count, is_new, is_month_new, user_id FROM flagged
"""

PV_UV_BY_ARRIVAL = ARRIVAL_FLAGS + f"""
SELECT channel_id, grain, period, sum(count)::BIGINT AS pv, sum(flag)::BIGINT AS uv
FROM ({_GRAIN_ROWS}) GROUP BY ALL
"""

FRESHNESS_BY_ARRIVAL = ARRIVAL_FLAGS + f"""
SELECT channel_id, grain, period, sum(flag)::BIGINT AS new_count,
       count(*) FILTER (WHERE is_new = 0 AND flag = 1)::BIGINT AS old_count
FROM ({_GRAIN_ROWS}) GROUP BY ALL
"""

CHANNEL_HOTNESS = VALID_CLICKS + """
SELECT channel_id, sum(count)::BIGINT AS visited FROM clicks GROUP BY channel_id
"""

# Distinct users per period; returning users are those with a click on the
# channel before the period's first click of theirs.
CHANNEL_REPORT_DISTINCT = VALID_CLICKS + f"""
, periods AS (SELECT *, {_PERIODS} FROM clicks)
, firsts AS (
  SELECT channel_id, user_id, min(event_ms) AS first_ms FROM periods GROUP BY ALL
)
, grains AS (
  SELECT channel_id, 'hour' AS grain, hour AS period, user_id, count, event_ms FROM periods
  UNION ALL SELECT channel_id, 'day', day, user_id, count, event_ms FROM periods
  UNION ALL SELECT channel_id, 'month', month, user_id, count, event_ms FROM periods
)
, per_user AS (
  SELECT channel_id, grain, period, user_id, sum(count) AS pv, min(event_ms) AS min_ms
  FROM grains GROUP BY ALL
)
SELECT p.channel_id, grain, period, sum(pv)::BIGINT AS pv, count(*)::BIGINT AS uv,
       count(*)::BIGINT AS new_count,
       count(*) FILTER (WHERE f.first_ms < p.min_ms)::BIGINT AS old_count
FROM per_user p JOIN firsts f USING (channel_id, user_id)
GROUP BY ALL
"""

VISITOR_HISTORY = VALID_CLICKS + """
SELECT user_id, channel_id,
       arg_max(event_ms, (arrival_us, partition, "offset")) AS last_visited_ms,
       count(*)::BIGINT AS clicks
FROM clicks GROUP BY ALL
"""

FIRST_TIME_VISITORS = VALID_CLICKS + f"""
, firsts AS (
  SELECT channel_id, user_id, arg_min(event_ms, (arrival_us, partition, "offset")) AS event_ms
  FROM clicks GROUP BY ALL
), periods AS (SELECT *, {_PERIODS} FROM firsts)
SELECT channel_id, grain, period, count(*)::BIGINT AS first_visitors FROM (
  SELECT channel_id, 'hour' AS grain, hour AS period FROM periods
  UNION ALL SELECT channel_id, 'day', day FROM periods
  UNION ALL SELECT channel_id, 'month', month FROM periods
) GROUP BY ALL
"""

# Late clicks: window end at or before the largest timestamp of earlier arrivals.
LATE_CLICKS = VALID_CLICKS + """
, marked AS (
  SELECT *, event_ms - (event_ms % 3000) AS window_start,
         max(event_ms) OVER (ORDER BY arrival_us, partition, "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms
  FROM clicks
)
SELECT partition, "offset", channel_id, event_ms, window_start, watermark_ms
FROM marked WHERE window_start + 2999 <= watermark_ms
"""

WINDOW_METRICS = ARRIVAL_FLAGS.replace("), flagged AS (", "), flagged_all AS (") + """
, marked AS (
  SELECT *, event_ms - (event_ms % 3000) AS window_start,
         max(event_ms) OVER (ORDER BY arrival_us, partition, "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms
  FROM flagged_all
), flagged AS (
  SELECT * FROM marked WHERE watermark_ms IS NULL OR window_start + 2999 > watermark_ms
)
SELECT window_start, channel_id, grain, period, sum(count)::BIGINT AS pv,
       sum(flag)::BIGINT AS uv, sum(flag)::BIGINT AS new_count,
       count(*) FILTER (WHERE is_new = 0 AND flag = 1)::BIGINT AS old_count
FROM (
  SELECT window_start, channel_id, 'hour' AS grain, hour AS period, count, is_new, is_hour_new AS flag FROM flagged
  UNION ALL SELECT window_start, channel_id, 'day', day, count, is_new, is_day_new FROM flagged
  UNION ALL SELECT window_start, channel_id, 'month', month, count, is_new, is_month_new FROM flagged
) GROUP BY ALL
"""

PERIOD_TOTALS_BY_ARRIVAL = ARRIVAL_FLAGS + f"""
SELECT channel_id, grain, period, sum(count)::BIGINT AS pv, sum(flag)::BIGINT AS uv,
       count(*) FILTER (WHERE is_new = 0 AND flag = 1)::BIGINT AS old_count
FROM ({_GRAIN_ROWS}) GROUP BY ALL
"""

CHANNEL_METRICS_AFTER_STORED_HISTORY = ARRIVAL_FLAGS_WITH_STORED + f"""
SELECT channel_id, grain, period, sum(count)::BIGINT AS pv, sum(flag)::BIGINT AS uv,
       sum(flag)::BIGINT AS new_count,
       count(*) FILTER (WHERE is_new = 0 AND flag = 1)::BIGINT AS old_count
FROM ({_GRAIN_ROWS}) GROUP BY ALL
"""

VISIT_HISTORY_MERGED = VALID_CLICKS + """
, seen AS (
  SELECT user_id || ':' || channel_id AS row_key, user_id, channel_id,
         CAST(arg_max(event_ms, (arrival_us, partition, "offset")) AS VARCHAR) AS last_visited
  FROM clicks GROUP BY user_id, channel_id
)
SELECT row_key, user_id, channel_id, last_visited FROM visit_history
WHERE row_key NOT IN (SELECT row_key FROM seen)
UNION ALL
SELECT row_key, user_id, channel_id, last_visited FROM seen
"""

HOTNESS_PER_WINDOW = VALID_CLICKS + """
, marked AS (
  SELECT *, event_ms - (event_ms % 3000) AS window_start,
         max(event_ms) OVER (ORDER BY arrival_us, partition, "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms
  FROM clicks
)
SELECT window_start, channel_id, sum(count)::BIGINT AS visited
FROM marked WHERE watermark_ms IS NULL OR window_start + 2999 > watermark_ms
GROUP BY ALL
"""

# The same for windows that the largest timestamp of all clicks has passed.
HOTNESS_OF_CLOSED_WINDOWS = HOTNESS_PER_WINDOW + """
HAVING window_start + 2999 <= (SELECT max(event_ms) FROM clicks)
"""

# The channel report of posted click bodies; each counts once, at its receive time.
CHANNEL_REPORT_OF_POSTS = """
WITH bodies AS (
  SELECT epoch_ms(received_at) AS event_ms,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS m
  FROM click_posts
), clicks AS (
  SELECT event_ms, 1 AS count, m ->> 'userID' AS user_id, m ->> 'channelID' AS channel_id
  FROM bodies WHERE m ->> 'userID' IS NOT NULL AND m ->> 'channelID' IS NOT NULL
)
""" + CHANNEL_REPORT_DISTINCT.removeprefix(VALID_CLICKS)

AUDIENCE = VALID_CLICKS + f"""
, items AS (
  SELECT user_id, count, {_PERIODS}, unnest([
    {{'dimension': 'country', 'item': country}}, {{'dimension': 'province', 'item': province}},
    {{'dimension': 'city', 'item': city}}, {{'dimension': 'network', 'item': network}},
    {{'dimension': 'source', 'item': source}}, {{'dimension': 'browserType', 'item': browser_type}}]) AS d
  FROM clicks
), periods AS (
  SELECT user_id, count, d.dimension, nullif(trim(lower(d.item), ' '), '') AS item, unnest([
    {{'grain': 'hour', 'period': hour}}, {{'grain': 'day', 'period': day}},
    {{'grain': 'month', 'period': month}}]) AS p
  FROM items
)
SELECT dimension, item, p.grain AS grain, p.period AS period, sum(count)::BIGINT AS pv,
       count(DISTINCT user_id) AS uv
FROM periods GROUP BY ALL
"""
