"""Reference DuckDB SQL for each streaming job's output once all input has been processed."""

from eventmart.sql_parts import (
    PURCHASE_AMOUNT,
    EVENT_TS,
    FIELDS,
    CONVERSION_RATES,
    SESSION_TYPE,
    STAGE_COUNTS,
    STAGE_USERS,
    WELL_FORMED,
    clean_events_sql,
    summary_sql,
    valid_events_sql,
)

STREAM_LANDING_TO_ODS = f"SELECT {FIELDS}, dt FROM {valid_events_sql(WELL_FORMED)}"

STREAM_DROP_REPEATS = (
    f"SELECT DISTINCT {FIELDS}, dt FROM {valid_events_sql('staging_events')}"
)

STREAM_LATE_EVENT_ROUTING = f"""
WITH marked AS (
    SELECT *, max(ts) FILTER (ts <= received_at) OVER (
        ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
    ) AS mark
    FROM (SELECT received_at, {EVENT_TS} AS ts FROM late_events)
)
SELECT received_at::DATE AS received_date,
       CASE WHEN ts IS NULL THEN 'unreadable' WHEN ts > received_at THEN 'future'
            WHEN ts < mark - INTERVAL 24 HOURS THEN 'late' ELSE 'on_time' END AS route,
       count(*) AS row_cnt, min(ts) AS oldest_ts
FROM marked GROUP BY received_date, route
"""

STREAM_USER_BEHAVIOR_UPSERT = (
    f"SELECT * FROM {summary_sql(clean_events_sql('staging_events'))}"
)

STREAM_DAILY_FUNNEL = f"""
SELECT dt, count(*) FILTER (event_type = 'view') AS pv, {STAGE_USERS}, {CONVERSION_RATES}
FROM {clean_events_sql("staging_events")} GROUP BY dt
"""

STREAM_SESSION_PATHS = f"""
SELECT user_id, user_session, {STAGE_COUNTS}, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       {SESSION_TYPE}
FROM detail_archive GROUP BY user_id, user_session
"""

STREAM_CATEGORY_TRAFFIC = f"""
SELECT time_bucket(INTERVAL 15 MINUTES, event_ts) - to_minutes(back) AS window_start, category_l1,
       {STAGE_COUNTS}, {PURCHASE_AMOUNT} AS purchase_amt
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM detail_archive WHERE event_ts IS NOT NULL)
GROUP BY window_start, category_l1
"""

STREAM_REGION_SALES = f"""
SELECT date_trunc('hour', event_ts) AS hour_start,
       coalesce(nullif(lower(trim(region, ' ')), ''), 'unknown') AS region,
       count(*) AS purchase_cnt, {PURCHASE_AMOUNT} AS purchase_amt
FROM detail_archive LEFT JOIN user_profiles USING (user_id)
WHERE event_type = 'purchase' AND event_ts IS NOT NULL GROUP BY ALL
"""

STREAM_CART_OUTCOMES = """
SELECT c.user_id, c.product_id, c.event_ts AS cart_ts, min(p.event_ts) AS purchase_ts,
       CASE WHEN purchase_ts IS NULL THEN 'abandoned' ELSE 'bought' END AS outcome
FROM detail_archive c LEFT JOIN (FROM detail_archive WHERE event_type = 'purchase') p
  ON p.user_id = c.user_id AND p.product_id = c.product_id
 AND p.event_ts BETWEEN c.event_ts AND c.event_ts + INTERVAL 1 HOUR
WHERE c.event_type = 'cart' AND c.event_ts IS NOT NULL AND c.product_id IS NOT NULL
GROUP BY c.user_id, c.product_id, c.event_ts
"""
