"""Reference DuckDB SQL for the reports, used by the tests to validate the Spark results."""

from eventmart.sql_parts import (
    PURCHASE_AMOUNT,
    CONVERSION_RATES,
    SESSION_TYPE,
    STAGE_COUNTS,
    STAGE_NO,
    STAGE_USERS,
    rate_sql,
)

DAILY_PV_UV = f"""
SELECT dt, count(*) AS pv, count(DISTINCT user_id) AS uv, {rate_sql("pv", "uv", 2)} AS pv_per_uv
FROM detail_archive WHERE event_type = 'view' GROUP BY dt ORDER BY dt
"""

CRAWLER_DETECTION = """
WITH actions AS (
    SELECT DISTINCT user_id, event_ts, event_type, product_id
    FROM detail_archive WHERE event_ts IS NOT NULL
), spans AS (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY event_ts
                             RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING) AS in_span
    FROM actions
)
SELECT user_id, count(*) AS action_cnt, max(in_span) AS peak_actions,
       peak_actions >= 20 AS is_crawler,
       count(*) FILTER (event_type = 'view')
           / (SELECT nullif(count(*), 0) FROM actions WHERE event_type = 'view') AS view_share
FROM spans GROUP BY user_id
"""

SPENDING_RANK = f"""
SELECT user_id, view_cnt::INT AS view_cnt, cart_cnt::INT AS cart_cnt,
       purchase_cnt::INT AS purchase_cnt, purchase_amt,
       (rank() OVER (ORDER BY purchase_amt DESC))::INT AS spending_rank
FROM (SELECT user_id, {STAGE_COUNTS}, {PURCHASE_AMOUNT} AS purchase_amt
      FROM detail_archive WHERE dt = '2019-10-01' GROUP BY user_id)
ORDER BY spending_rank
"""

TOP_SPENDER = f"""
SELECT user_id, dt, {PURCHASE_AMOUNT} AS purchase_amt FROM detail_archive
GROUP BY user_id, dt ORDER BY purchase_amt DESC, user_id, dt LIMIT 1
"""

REPEAT_BUYERS = f"""
SELECT user_id, count(DISTINCT event_ts::DATE) AS purchase_days,
       min(event_ts::DATE) AS first_day, max(event_ts::DATE) AS last_day,
       count(*) AS purchase_cnt, {PURCHASE_AMOUNT} AS purchase_amt,
       (last_day - first_day) / (purchase_days - 1) AS mean_gap_days
FROM detail_archive WHERE event_type = 'purchase' AND event_ts IS NOT NULL
GROUP BY user_id HAVING purchase_days >= 2
"""

RFM_SCORES = f"""
WITH buyers AS (
    SELECT user_id, (max(max(event_ts::DATE)) OVER () - max(event_ts::DATE))::INT AS recency_days,
           count(DISTINCT event_ts::DATE)::INT AS frequency, {PURCHASE_AMOUNT} AS monetary
    FROM detail_archive WHERE event_type = 'purchase' AND event_ts IS NOT NULL GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
"""

PURCHASES_WITH_DAY_TOTALS = f"""
SELECT user_id, dt, event_ts, product_id, price, view_cnt::INT AS view_cnt,
       cart_cnt::INT AS cart_cnt, purchase_cnt::INT AS purchase_cnt, purchase_amt,
       price / nullif(purchase_amt, 0) AS spend_share
FROM detail_archive
JOIN (SELECT user_id, dt, {STAGE_COUNTS}, {PURCHASE_AMOUNT} AS purchase_amt
      FROM detail_archive GROUP BY user_id, dt) USING (user_id, dt)
WHERE event_type = 'purchase'
"""

_CARTERS = """(SELECT dt, user_id, count(*) AS cart_cnt
               FROM detail_archive WHERE event_type = 'cart' GROUP BY dt, user_id)"""
_BUYERS = f"""(SELECT dt, user_id, count(*) AS purchase_cnt, {PURCHASE_AMOUNT} AS purchase_amt
               FROM detail_archive WHERE event_type = 'purchase' GROUP BY dt, user_id)"""

VIEWERS_WITH_SPEND = f"""
SELECT dt, user_id, view_cnt, viewed_products, purchase_cnt, purchase_amt
FROM (SELECT dt, user_id, count(*) AS view_cnt, count(DISTINCT product_id) AS viewed_products
      FROM detail_archive WHERE event_type = 'view' GROUP BY dt, user_id)
LEFT JOIN {_BUYERS} USING (dt, user_id)
"""

BUYERS_WITH_CARTS = f"""
WITH uncarted AS (
    SELECT dt, user_id, count(product_id) AS products FROM (
        SELECT dt, user_id, product_id FROM detail_archive WHERE event_type = 'purchase'
        EXCEPT SELECT dt, user_id, product_id FROM detail_archive WHERE event_type = 'cart'
    ) GROUP BY dt, user_id
)
SELECT dt, user_id, purchase_cnt, cart_cnt, coalesce(products, 0) AS uncarted_products
FROM {_CARTERS} RIGHT JOIN {_BUYERS} USING (dt, user_id) LEFT JOIN uncarted USING (dt, user_id)
"""

CARTERS_VERSUS_BUYERS = f"""
SELECT dt, user_id, cart_cnt, purchase_cnt,
       CASE WHEN cart_cnt IS NULL THEN 'purchase_only'
            WHEN purchase_cnt IS NULL THEN 'cart_only' ELSE 'both' END AS side
FROM {_CARTERS} FULL JOIN {_BUYERS} USING (dt, user_id)
"""

SESSION_PATHS = f"""
SELECT user_id, user_session, count(*) AS event_cnt, {STAGE_COUNTS}, {SESSION_TYPE}
FROM detail_archive GROUP BY user_id, user_session ORDER BY purchase_cnt DESC, cart_cnt DESC
"""

DAILY_SESSION_QUALITY = f"""
WITH sessions AS (
    SELECT min(event_ts)::DATE AS start_date, count(*) AS events, {STAGE_COUNTS},
           date_diff('second', min(event_ts), max(event_ts)) AS length
    FROM detail_archive WHERE event_ts IS NOT NULL AND user_session <> ''
    GROUP BY user_id, user_session
)
SELECT start_date, count(*) AS session_cnt, avg(events) AS mean_events, avg(length) AS mean_seconds,
       {rate_sql("count(*) FILTER (events = 1)", "count(*)")} AS bounce_rate,
       {rate_sql("count(*) FILTER (purchase_cnt > 0)", "count(*)")} AS conversion_rate,
       {rate_sql("count(*) FILTER (cart_cnt > 0 AND purchase_cnt = 0)",
             "count(*) FILTER (cart_cnt > 0)")} AS abandon_rate
FROM sessions GROUP BY start_date
"""

SESSION_PATH_PATTERNS = f"""
WITH steps AS (
    SELECT user_id, user_session, event_type, row_number() OVER in_order AS step
    FROM detail_archive WHERE event_ts IS NOT NULL AND user_session <> ''
    WINDOW in_order AS (PARTITION BY user_id, user_session ORDER BY event_ts, {STAGE_NO})
    QUALIFY event_type IS DISTINCT FROM lag(event_type) OVER in_order
), paths AS (
    SELECT user_id, string_agg(event_type, '>' ORDER BY step) AS path, count(*)::INT AS step_cnt
    FROM steps GROUP BY user_id, user_session
)
SELECT path, step_cnt, count(*) AS session_cnt, count(DISTINCT user_id) AS user_cnt,
       count(*) / (SELECT count(*) FROM paths) AS session_share
FROM paths GROUP BY path, step_cnt
"""

INACTIVITY_VISITS = f"""
WITH gaps AS (
    SELECT *, date_diff('second', lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts),
                        event_ts) AS gap
    FROM detail_archive WHERE event_ts IS NOT NULL
), numbered AS (
    SELECT *, (count(*) FILTER (gap IS NULL OR gap > 1800)
               OVER (PARTITION BY user_id ORDER BY event_ts))::INT AS visit_no
    FROM gaps
)
SELECT user_id, visit_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS event_cnt,
       count(DISTINCT nullif(user_session, '')) AS session_cnt, {PURCHASE_AMOUNT} AS purchase_amt
FROM numbered GROUP BY user_id, visit_no
"""

USER_EVENT_SEQUENCE = f"""
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY event_ts NULLS FIRST, {STAGE_NO},
                          product_id NULLS FIRST, user_session NULLS FIRST) AS event_seq,
       event_ts, event_type, product_id, user_session
FROM detail_archive
"""

ORDERED_FUNNEL = f"""
WITH started AS (
    SELECT *, min(event_ts) FILTER (event_type = 'view')
              OVER (PARTITION BY user_id, user_session, product_id) AS start_ts
    FROM detail_archive WHERE event_ts IS NOT NULL AND product_id IS NOT NULL AND user_session <> ''
), journeys AS (
    SELECT start_ts,
           min(event_ts) FILTER (event_type = 'cart' AND event_ts >= start_ts) AS cart_ts,
           max(event_ts) FILTER (event_type = 'purchase') AS purchase_ts
    FROM started WHERE start_ts IS NOT NULL GROUP BY user_id, user_session, product_id, start_ts
)
SELECT start_ts::DATE AS start_date, count(*) AS viewed, count(cart_ts) AS carted,
       count(*) FILTER (purchase_ts >= cart_ts) AS bought,
       {rate_sql("carted", "viewed")} AS view_to_cart_rate,
       {rate_sql("bought", "carted")} AS cart_to_purchase_rate
FROM journeys GROUP BY start_date
"""

CATEGORY_FUNNEL_ROLLUP = f"""
SELECT (3 - bit_count(grouping(category_l1, category_l2, category_l3)))::INT AS depth,
       category_l1, category_l2, category_l3, {STAGE_USERS}, {CONVERSION_RATES}, {PURCHASE_AMOUNT} AS purchase_amt
FROM detail_archive GROUP BY ROLLUP (category_l1, category_l2, category_l3)
"""

SEGMENT_FUNNEL_CUBE = f"""
SELECT region, channel, {STAGE_USERS}, {CONVERSION_RATES}, {PURCHASE_AMOUNT} AS purchase_amt
FROM (SELECT user_id, event_type, price,
             coalesce(nullif(lower(trim(region, ' ')), ''), 'unknown') AS region,
             coalesce(nullif(lower(trim(channel, ' ')), ''), 'unknown') AS channel
      FROM detail_archive LEFT JOIN user_profiles USING (user_id))
GROUP BY CUBE (region, channel)
"""

ABANDONED_CARTS = """
WITH marked AS (
    SELECT *, max(event_ts) OVER () AS newest,
           max(event_ts) FILTER (event_type = 'cart')
               OVER (PARTITION BY user_id, product_id) AS last_cart_ts
    FROM detail_archive WHERE event_ts IS NOT NULL AND product_id IS NOT NULL
)
SELECT user_id, product_id, last_cart_ts,
       max(price) FILTER (event_type = 'cart') AS cart_price,
       count(*) FILTER (event_type = 'view' AND event_ts > last_cart_ts) AS later_views
FROM marked WHERE event_ts >= last_cart_ts AND last_cart_ts <= newest - INTERVAL 24 HOURS
GROUP BY user_id, product_id, last_cart_ts HAVING NOT bool_or(event_type = 'purchase')
"""

PURCHASE_LAST_VIEW = """
WITH purchases AS MATERIALIZED (
    SELECT row_number() OVER () AS purchase_no, user_id, product_id, event_ts AS purchase_ts, price
    FROM detail_archive WHERE event_type = 'purchase'
)
SELECT p.user_id, p.product_id, purchase_ts, p.price, count(v.event_ts) AS view_cnt,
       max(v.event_ts) AS last_view_ts,
       date_diff('second', last_view_ts, purchase_ts) AS seconds_since_view,
       first(v.price ORDER BY v.event_ts DESC, v.price DESC NULLS LAST) AS viewed_price
FROM purchases p LEFT JOIN (FROM detail_archive WHERE event_type = 'view') v
  ON v.user_id = p.user_id AND v.product_id = p.product_id
 AND v.event_ts BETWEEN purchase_ts - INTERVAL 168 HOURS AND purchase_ts
GROUP BY purchase_no, p.user_id, p.product_id, purchase_ts, p.price
"""

TIME_TO_PURCHASE = """
WITH firsts AS (
    SELECT min(event_ts) FILTER (event_type = 'view') AS view_ts,
           min(event_ts) FILTER (event_type = 'purchase') AS purchase_ts,
           date_diff('second', view_ts, purchase_ts) AS delay
    FROM detail_archive WHERE product_id IS NOT NULL GROUP BY user_id, product_id
)
SELECT purchase_ts::DATE AS purchase_date, count(*) AS conversions, avg(delay) AS mean_seconds,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS p50_seconds,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_seconds,
       max(delay) AS max_seconds
FROM firsts WHERE delay >= 0 GROUP BY purchase_date
"""

USER_RUNNING_TOTALS = f"""
SELECT user_id, event_date, (row_number() OVER so_far)::INT AS active_day_no,
       (event_date - lag(event_date) OVER so_far)::INT AS days_since_previous,
       (sum(view_cnt) OVER so_far)::BIGINT AS total_views,
       (sum(cart_cnt) OVER so_far)::BIGINT AS total_carts,
       (sum(purchase_cnt) OVER so_far)::BIGINT AS total_purchases,
       (sum(spend::DECIMAL(18, 2)) OVER so_far)::DOUBLE AS total_amt
FROM (SELECT user_id, event_ts::DATE AS event_date, {STAGE_COUNTS}, {PURCHASE_AMOUNT} AS spend
      FROM detail_archive WHERE event_ts IS NOT NULL GROUP BY user_id, event_date)
WINDOW so_far AS (PARTITION BY user_id ORDER BY event_date)
"""

COHORT_RETENTION = f"""
WITH weeks AS (
    SELECT user_id, event_type, date_trunc('week', event_ts)::DATE AS monday,
           min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM detail_archive WHERE event_ts IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY cohort_week
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_no, cohort_users,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buying_users,
       {rate_sql("active_users", "cohort_users")} AS retention_rate
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week_no, cohort_users
"""

_ACTIVE_DAYS = """active AS (
    SELECT DISTINCT user_id, event_ts::DATE AS active_on
    FROM detail_archive WHERE event_ts IS NOT NULL
)"""

ROLLING_ACTIVE_USERS = f"""
WITH {_ACTIVE_DAYS}
SELECT event_date, count(DISTINCT user_id) FILTER (active_on = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (active_on > event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d, {rate_sql("users_1d", "users_30d")} AS stickiness
FROM (SELECT DISTINCT active_on AS event_date FROM active)
JOIN active ON active_on BETWEEN event_date - 29 AND event_date GROUP BY event_date
"""

WEEKLY_USER_GROWTH = """
WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', event_ts)::DATE AS week_start
    FROM detail_archive WHERE event_ts IS NOT NULL
), gaps AS (
    SELECT *, week_start - lag(week_start) OVER (PARTITION BY user_id ORDER BY week_start) AS gap
    FROM active
), weeks AS (
    SELECT week_start, count(*) AS active_users, count(*) FILTER (gap IS NULL) AS new_users,
           count(*) FILTER (gap = 7) AS retained_users, count(*) FILTER (gap > 7) AS returning_users
    FROM gaps GROUP BY week_start
)
SELECT weeks.*, coalesce(earlier.active_users, 0) - weeks.retained_users AS lapsed_users
FROM weeks LEFT JOIN weeks earlier ON earlier.week_start = weeks.week_start - 7
"""

ACTIVITY_STREAKS = f"""
WITH {_ACTIVE_DAYS}, streaks AS (
    SELECT user_id, count(*) AS length, min(active_on) AS began
    FROM (SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY active_on))::INT AS n
          FROM active)
    GROUP BY user_id, active_on - n
)
SELECT user_id, sum(length)::INT AS active_days, count(*)::INT AS streak_cnt,
       max(length)::INT AS longest_days, first(began ORDER BY length DESC, began) AS longest_start
FROM streaks GROUP BY user_id
"""

BRAND_CATEGORY_SALES = f"""
SELECT coalesce(nullif(lower(trim(brand, ' ')), ''), 'unknown') AS brand_label,
       coalesce(nullif(category_l1, ''), 'unknown') || ' > '
           || coalesce(nullif(category_l2, ''), 'unknown') AS category_label,
       {STAGE_COUNTS}, {PURCHASE_AMOUNT} AS purchase_amt, count(DISTINCT brand) AS spellings
FROM detail_archive GROUP BY brand_label, category_label
"""

DAILY_SALES_TREND = f"""
WITH sales AS (
    SELECT event_ts::DATE AS sale_date, {PURCHASE_AMOUNT} AS revenue, count(DISTINCT user_id) AS buyer_cnt,
           count(DISTINCT (user_id, event_ts)) AS order_cnt
    FROM detail_archive WHERE event_type = 'purchase' AND event_ts IS NOT NULL GROUP BY sale_date
)
SELECT sales.*, sales.revenue / sales.order_cnt AS mean_order_value,
       (SELECT sum(revenue::DECIMAL(18, 2))::DOUBLE FROM sales recent
        WHERE recent.sale_date BETWEEN sales.sale_date - 6 AND sales.sale_date) AS revenue_7d,
       sales.revenue / nullif(earlier.revenue, 0) AS week_ratio
FROM sales LEFT JOIN sales earlier ON earlier.sale_date = sales.sale_date - 7
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT category_l1, product_id, {PURCHASE_AMOUNT} AS revenue, count(*) AS purchase_cnt,
       count(DISTINCT user_id) AS buyer_cnt,
       (rank() OVER (PARTITION BY category_l1 ORDER BY revenue DESC))::INT AS revenue_rank
FROM detail_archive WHERE event_type = 'purchase' AND product_id IS NOT NULL
GROUP BY category_l1, product_id QUALIFY revenue_rank <= 10
"""

PRODUCT_ABC_CLASSES = """
WITH products AS (
    SELECT product_id, coalesce(sum(price::DECIMAL(18, 2))
                                FILTER (event_type = 'purchase' AND price > 0), 0) AS own
    FROM detail_archive WHERE product_id IS NOT NULL GROUP BY product_id
), placed AS (
    SELECT *, sum(own) OVER () AS everything,
           sum(own) OVER (ORDER BY own DESC) - sum(own) OVER (PARTITION BY own) AS above
    FROM products
)
SELECT product_id, own::DOUBLE AS revenue, above::DOUBLE AS revenue_above,
       CASE WHEN 100 * above < 80 * everything THEN 'A'
            WHEN 100 * above < 95 * everything THEN 'B' ELSE 'C' END AS abc_class
FROM placed
"""

PRODUCT_PRICE_HISTORY = """
WITH instants AS (
    SELECT product_id, event_ts AS valid_from, max(price) AS price FROM detail_archive
    WHERE product_id IS NOT NULL AND event_ts IS NOT NULL AND price > 0
    GROUP BY product_id, event_ts
), changes AS (
    SELECT * FROM instants
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY valid_from)
)
SELECT product_id, (row_number() OVER in_time)::INT AS version_no, price, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from)
"""
