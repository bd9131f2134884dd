"""Reference DuckDB SQL for the expected results of the data quality jobs."""

from eventmart.schemas import STAGING, TEXT
from eventmart.sql_parts import (
    PURCHASE_AMOUNT,
    FIELDS,
    VALID_TYPE_AND_USER,
    CONVERSION_RATES,
    RECORDS,
    STAGE_USERS,
    clean_events_sql,
    summary_sql,
    valid_events_sql,
)

VALIDATE_WAREHOUSE = f"""
WITH dwd AS {clean_events_sql("staging_events")}, dws AS {summary_sql("dwd")},
ads AS (SELECT dt, {STAGE_USERS}, {CONVERSION_RATES} FROM dwd GROUP BY dt),
best AS (FROM dws ORDER BY purchase_amt DESC, user_id LIMIT 1),
measured AS (
    SELECT check_name, dt, expected, CASE check_name
        WHEN 'ods_row_count' THEN (SELECT count(*) FROM {valid_events_sql("staging_events")})
        WHEN 'dwd_row_count' THEN (SELECT count(*) FROM dwd)
        WHEN 'dws_row_count' THEN (SELECT count(*) FROM dws)
        WHEN 'funnel_view_users' THEN view_users
        WHEN 'funnel_cart_users' THEN cart_users
        WHEN 'funnel_purchase_users' THEN purchase_users
        WHEN 'funnel_view_to_cart' THEN view_to_cart_rate::DECIMAL(24, 4)
        WHEN 'funnel_cart_to_purchase' THEN cart_to_purchase_rate::DECIMAL(24, 4)
        WHEN 'top_spender_user_id' THEN (SELECT user_id FROM best)
        WHEN 'top_spender_amt' THEN (SELECT purchase_amt::DECIMAL(24, 4) FROM best)
        ELSE -1 END AS figure
    FROM check_targets LEFT JOIN ads USING (dt)
)
SELECT check_name, dt, expected, nullif(figure, -1)::DECIMAL(24, 4) AS actual,
       figure IS DISTINCT FROM -1 AND figure IS NOT DISTINCT FROM expected AS passed
FROM measured
"""

LAYER_RECONCILIATION = f"""
WITH sent AS (
    SELECT 0 AS delivery_no, {FIELDS} FROM staging_events
    UNION ALL SELECT delivery_no, {FIELDS} FROM resent_events
), totals AS (
    SELECT dt, delivery_no, count(*) AS n, {PURCHASE_AMOUNT} AS spend FROM {clean_events_sql("sent")} GROUP BY ALL
), ods AS (
    SELECT dt, n, spend FROM totals
    JOIN (SELECT dt, max(delivery_no) AS delivery_no FROM {valid_events_sql("sent")} GROUP BY dt)
    USING (dt, delivery_no)
), dwd AS (FROM totals QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY dt))
SELECT dt, coalesce(ods.n, 0) AS ods_events, dwd.n AS dwd_events, dwd.n AS dws_events,
       coalesce(ods.spend, 0) AS ods_amt, dwd.spend AS dwd_amt, dwd.spend AS dws_amt,
       CASE WHEN ods.n IS NULL THEN 'dwd' END AS stale_layer
FROM dwd LEFT JOIN ods USING (dt)
"""


def _column_profile_sql(name: str, is_text: bool) -> str:
    blank_count = f"count(*) FILTER (trim({name}, ' ') = '')" if is_text else "NULL"
    max_length = f"max(length({name}))" if is_text else "NULL"
    return f"""SELECT '{name}' AS column_name, count(*) AS row_cnt,
    count(*) - count({name}) AS null_cnt, count(DISTINCT {name}) AS distinct_cnt,
    (SELECT coalesce(max(n), 0)
     FROM (SELECT count({name}) AS n FROM staging_events GROUP BY {name})) AS top_cnt,
    ({blank_count})::BIGINT AS blank_cnt, ({max_length})::INT AS max_length FROM staging_events"""


STAGING_COLUMN_PROFILE = "\nUNION ALL ".join(
    _column_profile_sql(f.name, f.dataType == TEXT) for f in STAGING
)

DROPPED_ROW_AUDIT = """
SELECT CASE WHEN outcome NOT IN ('no_time', 'header') THEN left(event_time, 10) END AS dt,
       outcome, count(*) AS row_cnt
FROM (SELECT event_time, CASE
        WHEN coalesce(event_time, '') = '' THEN 'no_time'
        WHEN event_time = 'event_time' THEN 'header'
        WHEN coalesce(event_type, '') NOT IN ('view', 'cart', 'purchase') THEN 'bad_type'
        WHEN coalesce(user_id, 0) <= 100000 THEN 'bad_user'
        WHEN event_type = 'purchase' AND coalesce(price, 0) <= 0 THEN 'bad_price'
        ELSE 'kept' END AS outcome
      FROM staging_events)
GROUP BY ALL
"""

DAILY_VOLUME_ALERTS = f"""
WITH calendar AS (
    SELECT strftime(DATE '2019-11-01' + n::INT, '%Y-%m-%d') AS dt,
           unnest(['view', 'cart', 'purchase']) AS event_type
    FROM range(30) AS numbers(n)
), counted AS (
    SELECT dt, event_type, count(user_id) AS row_cnt,
           median(row_cnt) OVER (PARTITION BY event_type ORDER BY dt
                                 ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
    FROM calendar LEFT JOIN {valid_events_sql("staging_events")} USING (dt, event_type) GROUP BY dt, event_type
)
SELECT *, CASE WHEN row_cnt = 0 THEN 'missing' WHEN row_cnt < baseline / 2 THEN 'low'
               WHEN row_cnt > baseline * 2 THEN 'high' ELSE 'ok' END AS status
FROM counted
"""

RESEND_DIFFERENCES = f"""
WITH sides AS (
    SELECT left(event_time, 10) AS dt, NULL AS sent_in, {FIELDS} FROM staging_events
    UNION ALL SELECT left(event_time, 10), delivery_no, {FIELDS} FROM resent_events
)
SELECT dt, delivery_no, {FIELDS}, count(*) FILTER (sent_in IS NULL) AS staged_cnt,
       count(*) FILTER (sent_in = delivery_no) AS resent_cnt
FROM sides JOIN (SELECT dt, max(sent_in) AS delivery_no FROM sides GROUP BY dt) USING (dt)
WHERE delivery_no IS NOT NULL GROUP BY ALL HAVING staged_cnt <> resent_cnt
"""

CAST_FAILURE_PROFILE = f"""
SELECT file_name, field_name, count(*) - count(written) AS null_cnt,
       count(*) FILTER (converts) AS ok_cnt, count(written) - ok_cnt AS failed_cnt
FROM (SELECT file_name, unnest(['product_id', 'category_id', 'price', 'user_id']) AS field_name,
             unnest([f[3], f[4], f[7], f[8]]) AS written,
             unnest([product_id IS NOT NULL, category_id IS NOT NULL, price IS NOT NULL,
                     user_id IS NOT NULL]) AS converts
      FROM {RECORDS})
GROUP BY file_name, field_name
"""

LOADER_PARITY_REPORT = f"""
SELECT left(event_time, 10) AS dt, count(*) FILTER (defect IS NULL) AS typed_rows,
       count(event_time) AS text_rows,
       count(DISTINCT user_id) FILTER (defect IS NULL) AS typed_users,
       count(DISTINCT user_id) FILTER (event_time IS NOT NULL) AS text_users,
       typed_rows = text_rows AS agree
FROM {RECORDS} WHERE {VALID_TYPE_AND_USER} AND (defect IS NULL OR event_time IS NOT NULL)
GROUP BY dt
"""
