"""Reference DuckDB SQL for the expected table contents after each warehouse job."""

from eventmart.sql_parts import (
    PURCHASE_AMOUNT,
    EVENT_TS,
    FIELDS,
    FINISHED_FILES,
    CONVERSION_RATES,
    RECORDS,
    SPLIT_LINES,
    STAGE_USERS,
    WELL_FORMED,
    clean_events_sql,
    summary_sql,
    valid_events_sql,
)

_RAW = valid_events_sql("staging_events")
_CLEAN = clean_events_sql("staging_events")
_STAGED_AND_LATE = f"""(SELECT {FIELDS}, false AS is_late FROM staging_events
    UNION ALL SELECT {FIELDS}, true FROM late_events)"""
_DETAIL_ROWS = "count(*) AS dwd_rows, count(DISTINCT user_id) AS dws_rows"


def _row_counts_and_funnel_sql(staging_table: str) -> str:
    return f"""
SELECT * FROM (SELECT dt, count(*) AS ods_rows FROM {valid_events_sql(staging_table)} GROUP BY dt)
JOIN (SELECT dt, {_DETAIL_ROWS}, {STAGE_USERS}, {CONVERSION_RATES} FROM {clean_events_sql(staging_table)} GROUP BY dt) USING (dt)
"""


WAREHOUSE_END_TO_END = _row_counts_and_funnel_sql(WELL_FORMED)

WAREHOUSE_END_TO_END_ORC = f"SELECT * FROM {summary_sql(clean_events_sql(RECORDS))}"

WAREHOUSE_LIFECYCLE = f"""
WITH loaded(layer, n) AS (
    SELECT 'staging', count(*) FROM staging_events
    UNION ALL SELECT 'ods', count(*) FROM {_RAW}
    UNION ALL SELECT 'dwd', count(*) FROM {_CLEAN}
    UNION ALL SELECT 'dws', count(DISTINCT (user_id, dt)) FROM {_CLEAN}
    UNION ALL SELECT 'ads', count(DISTINCT dt) FROM {_CLEAN}
)
SELECT step_no, layer, step_no < 8 AS table_exists,
       CASE WHEN step_no IN (1, 5) THEN 0 WHEN step_no < 8 THEN n END AS row_count
FROM (SELECT unnest(range(1, 9))::INT AS step_no, * FROM loaded)
"""

WAREHOUSE_RESTART = f"""
SELECT dt, ods_rows, coalesce(dwd_rows, 0) AS dwd_rows, coalesce(dws_rows, 0) AS dws_rows,
       (spend IS NOT NULL)::BIGINT AS ads_rows, coalesce(spend, 0) AS purchase_amt
FROM (SELECT dt, count(*) AS ods_rows FROM {_RAW} GROUP BY dt)
LEFT JOIN (SELECT dt, {_DETAIL_ROWS}, {PURCHASE_AMOUNT} AS spend FROM {_CLEAN} GROUP BY dt) USING (dt)
"""

LOAD_STAGING = f"SELECT * FROM {WELL_FORMED}"

CSV_SCAN_TEXT = f"""
SELECT file_name, f[1] AS event_time, f[2] AS event_type, f[3] AS product_id, f[4] AS category_id,
       f[5] AS category_code, f[6] AS brand, f[7] AS price, f[8] AS user_id, f[9] AS user_session
FROM {SPLIT_LINES}
"""

CSV_LOAD_STRICT = f"""
SELECT file_name, count(line_no) AS record_cnt,
       min(line_no) FILTER (defect IS NOT NULL) AS first_bad_line,
       first_bad_line IS NULL AS accepted,
       CASE WHEN accepted THEN record_cnt ELSE 0 END AS loaded_rows
FROM {FINISHED_FILES} LEFT JOIN {RECORDS} USING (file_name) GROUP BY file_name
"""

CSV_QUARANTINE = f"""
SELECT file_name, line_no, defect AS reason, line FROM {RECORDS} WHERE defect IS NOT NULL
"""

LOAD_WITH_ERROR_POLICY = f"""
WITH files AS (
    SELECT file_name, count(line_no) - count(defect) AS good_rows, count(defect) AS bad_rows,
           min(line_no) FILTER (defect IS NOT NULL) AS first_bad_line
    FROM {FINISHED_FILES} LEFT JOIN {RECORDS} USING (file_name) GROUP BY file_name
), decided AS (
    SELECT 'continue' AS policy, true AS accepted, * FROM files
    UNION ALL SELECT 'skip_file', bad_rows = 0, * FROM files
    UNION ALL SELECT 'abort', sum(bad_rows) OVER () = 0, * FROM files
)
SELECT policy, file_name, accepted, CASE WHEN accepted THEN good_rows ELSE 0 END AS loaded_rows,
       bad_rows AS quarantined_rows, first_bad_line
FROM decided
"""

LOAD_NEW_FILES_ONCE = f"""
SELECT file_name, CASE WHEN file_name < 'events_20191204' THEN 1 ELSE 2 END AS run_no,
       count(line_no) - count(defect) AS loaded_rows, count(defect) AS skipped_rows
FROM {FINISHED_FILES} LEFT JOIN {RECORDS} USING (file_name) GROUP BY file_name
"""

WAREHOUSE_INCREMENTAL_LOAD = f"""
WITH raw AS (
    SELECT *, CASE WHEN file_name < 'events_20191204' THEN 1 ELSE 2 END AS loaded_in
    FROM {valid_events_sql(RECORDS)} WHERE defect IS NULL
), so_far AS (
    SELECT run_no, raw.* FROM raw JOIN (SELECT DISTINCT loaded_in AS run_no, dt FROM raw) USING (dt)
    WHERE loaded_in <= run_no
), detail AS (
    SELECT run_no, dt, {_DETAIL_ROWS}, {STAGE_USERS}, {PURCHASE_AMOUNT} AS purchase_amt
    FROM so_far WHERE event_type <> 'purchase' OR price > 0 GROUP BY run_no, dt
)
SELECT run_no, dt, coalesce(COLUMNS('.*_(rows|users|amt)'), 0) AS "\\0"
FROM (SELECT run_no, dt, count(*) AS ods_rows FROM so_far GROUP BY run_no, dt)
LEFT JOIN detail USING (run_no, dt)
"""

EXPIRE_OLD_DAYS = f"""
SELECT dt, CASE WHEN dt < '0001' OR try_cast(dt AS DATE)::VARCHAR IS DISTINCT FROM dt THEN 'undated'
                WHEN dt < '2019-10-01' THEN 'expired' ELSE 'kept' END AS status,
       (status <> 'expired')::INT * count(*) AS dwd_rows, count(*) - dwd_rows AS cold_rows,
       count(DISTINCT user_id) AS dws_rows, {PURCHASE_AMOUNT} AS purchase_amt
FROM detail_archive GROUP BY dt
"""

BUILD_ODS = f"SELECT {FIELDS}, dt FROM {_RAW}"

BUILD_DWD = f"""
SELECT {EVENT_TS} AS event_ts, event_type, product_id, category_id,
       string_split(category_code, '.')[1] AS category_l1,
       string_split(category_code, '.')[2] AS category_l2,
       string_split(category_code, '.')[3] AS category_l3, brand, price, user_id, user_session, dt
FROM {_CLEAN}
"""

BUILD_USER_BEHAVIOR = f"SELECT * FROM {summary_sql('detail_archive')}"

BUILD_DAILY_FUNNEL = (
    f"SELECT {STAGE_USERS}, {CONVERSION_RATES}, dt FROM detail_archive GROUP BY dt"
)

LOAD_NEXT_MONTH = f"""
SELECT dt, origin, {_DETAIL_ROWS}, {STAGE_USERS}
FROM (SELECT dt, 'staging' AS origin, user_id, event_type FROM {_CLEAN}
      UNION ALL SELECT dt, 'archive', user_id, event_type FROM detail_archive
      WHERE dt NOT IN (SELECT dt FROM {_CLEAN}))
GROUP BY dt, origin
"""

RELOAD_RESENT_DAYS = f"""
WITH sent AS (
    SELECT 0 AS delivery_no, {FIELDS} FROM staging_events
    UNION ALL SELECT delivery_no, {FIELDS} FROM resent_events
), ods AS (
    SELECT dt, delivery_no AS ods_delivery, count(*) AS ods_rows FROM {valid_events_sql("sent")}
    GROUP BY dt, delivery_no QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY dt)
), dwd AS (
    SELECT dt, delivery_no AS dwd_delivery, {_DETAIL_ROWS}, {PURCHASE_AMOUNT} AS spend FROM {clean_events_sql("sent")}
    GROUP BY dt, delivery_no QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY dt)
)
SELECT dt, ods_delivery, dwd_delivery, ods_rows, coalesce(dwd_rows, 0) AS dwd_rows,
       coalesce(dws_rows, 0) AS dws_rows, coalesce(spend, 0) AS purchase_amt
FROM ods LEFT JOIN dwd USING (dt)
"""

APPEND_LATE_EVENTS = f"""
SELECT dt, count(*) FILTER (NOT is_late) AS rows_before, count(*) FILTER (is_late) AS rows_added,
       count(*) AS rows_after, count(DISTINCT user_id) AS users_after
FROM {valid_events_sql(_STAGED_AND_LATE)} GROUP BY dt
"""

INSERT_UNSEEN_LATE_EVENTS = f"""
SELECT {FIELDS}, dt, min(received_at) AS first_received_at
FROM {valid_events_sql("(FROM late_events UNION ALL BY NAME FROM staging_events)")}
GROUP BY ALL HAVING count(received_at) = count(*)
"""

CATCH_UP_LATE_EVENTS = _row_counts_and_funnel_sql(
    f"""(SELECT {FIELDS} FROM staging_events
    UNION ALL (SELECT {FIELDS} FROM late_events EXCEPT SELECT {FIELDS} FROM staging_events))"""
)

MERGE_LATE_USER_BEHAVIOR = f"""
SELECT * FROM {summary_sql(clean_events_sql(_STAGED_AND_LATE))}
JOIN (SELECT user_id, dt, CASE WHEN bool_and(is_late) THEN 'inserted'
                               WHEN bool_or(is_late) THEN 'updated'
                               ELSE 'unchanged' END AS merge_action
      FROM {clean_events_sql(_STAGED_AND_LATE)} GROUP BY user_id, dt) USING (user_id, dt)
"""

REFRESH_FUNNEL_AFTER_LATE_EVENTS = f"""
SELECT dt, staged.view_users AS old_view_users, staged.cart_users AS old_cart_users,
       staged.purchase_users AS old_purchase_users, restated.* EXCLUDE (dt)
FROM (SELECT dt, {STAGE_USERS}, {CONVERSION_RATES} FROM {clean_events_sql(_STAGED_AND_LATE)}
      GROUP BY dt HAVING bool_or(is_late)) restated
LEFT JOIN (SELECT dt, {STAGE_USERS} FROM {_CLEAN} GROUP BY dt) staged USING (dt)
"""

ERASE_REQUESTED_USERS = f"""
WITH marked AS (
    SELECT dt, event_type, CASE WHEN erase_requested_at IS NULL THEN user_id END AS user_id
    FROM detail_archive LEFT JOIN user_profiles USING (user_id)
)
SELECT dt, count(*) - count(user_id) AS erased_rows, count(user_id) AS dwd_rows,
       count(DISTINCT user_id) AS dws_rows, {STAGE_USERS}
FROM marked GROUP BY dt
"""

MIGRATE_ORC_TO_PARQUET = f"""
SELECT dt, count(*) AS source_rows, count(*) AS target_rows, 0::BIGINT AS differing_rows,
       count(DISTINCT user_id) AS user_cnt, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       max(category_id) AS max_category_id, {PURCHASE_AMOUNT} AS purchase_amt
FROM detail_archive GROUP BY dt
"""

REMOVE_REPEATED_EVENTS = f"""
SELECT dt, rows_before, rows_after, max_copies, amt_before, amt_after
FROM (SELECT dt, count(*) AS rows_before, {PURCHASE_AMOUNT} AS amt_before FROM detail_archive GROUP BY dt)
JOIN (SELECT dt, count(*) AS rows_after, max(copies) AS max_copies, {PURCHASE_AMOUNT} AS amt_after
      FROM (SELECT *, count(*) AS copies FROM detail_archive GROUP BY ALL) GROUP BY dt) USING (dt)
"""

PRODUCT_DIMENSION_UPSERT = """
SELECT product_id,
       first(brand ORDER BY event_ts DESC, brand DESC) FILTER (brand <> '') AS brand,
       first(category_id ORDER BY event_ts DESC, category_id DESC)
           FILTER (category_id IS NOT NULL) AS category_id,
       first(price ORDER BY event_ts DESC, price DESC) FILTER (price > 0) AS price,
       min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM detail_archive WHERE product_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY product_id
"""

REGISTER_EXTERNAL_PARTITIONS = f"""
SELECT dt, CASE WHEN dt < '2019-10-01' THEN 1 ELSE 2 END AS found_in, count(*) AS row_cnt,
       {PURCHASE_AMOUNT} AS purchase_amt
FROM detail_archive GROUP BY dt
"""

# The next two queries omit the file counts that depend on the writer.
COMPACTED_DAYS = f"""
SELECT dt, count(*) AS row_cnt, count(DISTINCT user_id) AS user_cnt,
       count(DISTINCT received_at::DATE) AS arrival_days, 1::BIGINT AS files_after
FROM {valid_events_sql("late_events")} GROUP BY dt
"""

CLUSTERED_DAYS = """
SELECT dt, count(*) AS row_cnt, count(DISTINCT user_id) AS user_cnt, min(user_id) AS min_user_id,
       max(user_id) AS max_user_id, 0::BIGINT AS overlapping_pairs
FROM detail_archive GROUP BY dt
"""

BUCKETED_USER_JOIN = f"""
SELECT user_id, region, channel, count(*) AS event_cnt,
       count(*) FILTER (event_type = 'purchase') AS purchase_cnt, {PURCHASE_AMOUNT} AS purchase_amt,
       count(*) FILTER (event_ts < signup_ts) AS events_before_signup
FROM detail_archive JOIN user_profiles USING (user_id) GROUP BY user_id, region, channel
"""
