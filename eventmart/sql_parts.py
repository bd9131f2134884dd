"""SQL fragments shared by the DuckDB reference queries in each package's `sql` module.

The reference queries specify expected results as simply as possible. No job runs them.
"""

FIELDS = (
    "event_time, event_type, product_id, category_id, category_code, brand, price, "
    "user_id, user_session"
)
STAGE_NO = "list_position(['view', 'cart', 'purchase'], event_type)"
PURCHASE_AMOUNT = (
    "coalesce(sum(price::DECIMAL(18, 2)) FILTER (event_type = 'purchase'), 0)::DOUBLE"
)
STAGE_COUNTS = """count(*) FILTER (event_type = 'view') AS view_cnt,
    count(*) FILTER (event_type = 'cart') AS cart_cnt,
    count(*) FILTER (event_type = 'purchase') AS purchase_cnt"""
STAGE_USERS = """count(DISTINCT user_id) FILTER (event_type = 'view') AS view_users,
    count(DISTINCT user_id) FILTER (event_type = 'cart') AS cart_users,
    count(DISTINCT user_id) FILTER (event_type = 'purchase') AS purchase_users"""
SESSION_TYPE = """CASE WHEN least(view_cnt, cart_cnt, purchase_cnt) > 0 THEN 'full_path'
    WHEN cart_cnt > 0 AND purchase_cnt = 0 THEN 'cart_abandon'
    ELSE 'browse_only' END AS session_type"""
VALID_TYPE_AND_USER = "event_type IN ('view', 'cart', 'purchase') AND user_id > 100000"


def rate_sql(numerator: str, denominator: str, decimal_places: int = 4) -> str:
    """Build SQL for a ratio of counts, rounded half up and null if the denominator is zero."""
    scale = 10**decimal_places
    return f"((2 * {scale} * {numerator} + {denominator}) // nullif(2 * {denominator}, 0) / {scale})"


CONVERSION_RATES = f"""{rate_sql("cart_users", "view_users")} AS view_to_cart_rate,
    {rate_sql("purchase_users", "cart_users")} AS cart_to_purchase_rate"""


def valid_events_sql(staged_events: str) -> str:
    """Build a subquery that selects the rows valid for the raw layer and adds `dt`."""
    return f"""(SELECT *, left(event_time, 10) AS dt FROM {staged_events}
    WHERE event_time NOT IN ('', 'event_time') AND {VALID_TYPE_AND_USER})"""


def clean_events_sql(staged_events: str) -> str:
    """Build a subquery that selects the rows valid for the detail layer and adds `dt`."""
    return f"(FROM {valid_events_sql(staged_events)} WHERE event_type <> 'purchase' OR price > 0)"


def summary_sql(events: str) -> str:
    """Build a subquery that aggregates clean events by user and day for the summary layer."""
    return f"""(SELECT user_id, view_cnt::INT AS view_cnt, cart_cnt::INT AS cart_cnt,
    purchase_cnt::INT AS purchase_cnt, purchase_amt, dt
    FROM (SELECT user_id, dt, {STAGE_COUNTS}, {PURCHASE_AMOUNT} AS purchase_amt
          FROM {events} GROUP BY user_id, dt))"""


EVENT_TS = r"""CASE WHEN event_time NOT LIKE '0000%'
    AND regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d( UTC)?')
    THEN try_cast(left(event_time, 19) AS TIMESTAMP) END"""

# Every non-empty line after the first of each fully uploaded file, with its fields as the list `f`.
SPLIT_LINES = r"""(SELECT *, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"\\]|\\.?)*"?[^,]*|[^,]*)', 1),
        lambda x: nullif(CASE WHEN x LIKE '"%'
            THEN regexp_replace(regexp_extract(x, '^"((?:[^"\\]|\\.?)*)', 1),
                                '\\(["\\])', '\1', 'g')
            ELSE x END, '')) AS f
    FROM landing_lines WHERE file_name LIKE '%.csv' AND line_no <> 1 AND line <> '')"""


def _parse_integer_sql(index: int) -> str:
    field = f"f[{index}]"
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS BIGINT) END"


# Every record with its fields cast where possible, and its first `defect`, if any.
RECORDS = rf"""(SELECT *, CASE WHEN len(f) < 9 THEN 'too_few_fields'
        WHEN len(f) > 9 THEN 'too_many_fields'
        WHEN f[3] IS NOT NULL AND product_id IS NULL THEN 'bad_product_id'
        WHEN f[4] IS NOT NULL AND category_id IS NULL THEN 'bad_category_id'
        WHEN f[7] IS NOT NULL AND price IS NULL THEN 'bad_price'
        WHEN f[8] IS NOT NULL AND user_id IS NULL THEN 'bad_user_id' END AS defect
    FROM (SELECT *, f[1] AS event_time, f[2] AS event_type, {_parse_integer_sql(3)} AS product_id,
                 {_parse_integer_sql(4)} AS category_id, f[5] AS category_code, f[6] AS brand,
                 CASE WHEN regexp_full_match(f[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                      THEN try_cast(f[7] AS DOUBLE) END AS price,
                 {_parse_integer_sql(8)} AS user_id, f[9] AS user_session
          FROM {SPLIT_LINES} WHERE NOT starts_with(line, 'event_time,')))"""
WELL_FORMED = f"(SELECT {FIELDS} FROM {RECORDS} WHERE defect IS NULL)"
FINISHED_FILES = (
    "(SELECT DISTINCT file_name FROM landing_lines WHERE file_name LIKE '%.csv')"
)
