"""DuckDB equivalents of the mining queries that can be expressed in plain SQL."""

_ITEMS = """items AS (
    SELECT DISTINCT (user_id, user_session) AS basket, product_id FROM detail_archive
    WHERE event_type = 'purchase' AND user_session <> '' AND product_id IS NOT NULL
)"""

CO_PURCHASE_PAIRS = f"""
WITH {_ITEMS}, counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.n AS baskets_a, b.n AS baskets_b,
       pair_baskets / a.n AS confidence_ab, pair_baskets / b.n AS confidence_ba,
       (SELECT count(DISTINCT basket) FROM items) * pair_baskets / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n HAVING pair_baskets >= 2
"""

FREQUENT_BASKETS = f"""
WITH RECURSIVE {_ITEMS}, everything AS (SELECT count(DISTINCT basket) AS n FROM items), grown AS (
    SELECT basket, [product_id] AS members, count(*) OVER (PARTITION BY product_id) AS basket_cnt
    FROM items
    UNION ALL
    SELECT basket, list_append(members, product_id),
           count(*) OVER (PARTITION BY members, product_id)
    FROM grown JOIN items USING (basket)
    WHERE product_id > members[-1] AND basket_cnt >= (SELECT greatest(3, n / 5000) FROM everything)
)
SELECT DISTINCT array_to_string(members, ',') AS products, len(members)::INT AS set_size,
       basket_cnt, basket_cnt / (SELECT n FROM everything) AS support
FROM grown WHERE basket_cnt >= (SELECT greatest(3, n / 5000) FROM everything)
"""

NEXT_VIEWED_PRODUCTS = """
WITH steps AS (
    SELECT user_id, product_id, lead(product_id) OVER (
        PARTITION BY user_id, user_session ORDER BY event_ts, product_id) AS next_product_id
    FROM detail_archive WHERE event_type = 'view' AND event_ts IS NOT NULL
     AND product_id IS NOT NULL AND user_session <> ''
), moves AS (
    SELECT product_id, next_product_id, count(DISTINCT user_id) AS user_cnt, count(*) AS move_cnt
    FROM steps WHERE product_id <> next_product_id GROUP BY product_id, next_product_id
)
SELECT product_id,
       (row_number() OVER (
           PARTITION BY product_id ORDER BY user_cnt DESC, move_cnt DESC, next_product_id
       ))::INT AS next_rank,
       next_product_id, user_cnt, move_cnt
FROM moves QUALIFY next_rank <= 5
"""

LINKED_ACCOUNTS = """
WITH RECURSIVE used AS (
    SELECT DISTINCT user_id, user_session FROM detail_archive WHERE user_session <> ''
), reached(user_id, other) AS (
    SELECT user_id, user_id FROM detail_archive
    UNION
    SELECT reached.user_id, b.user_id
    FROM reached JOIN used a ON a.user_id = other JOIN used b USING (user_session)
)
SELECT user_id, min(other) AS identity_id, count(*) AS identity_size FROM reached GROUP BY user_id
"""
