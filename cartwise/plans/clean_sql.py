"""DuckDB SQL for the cleaned tables, the common head of every check query.

The raw tables are views under their own names.  Each check query is
``CLEAN_CTES`` followed by ``, more_ctes AS (...) SELECT ...``.  The SQL states
the definitions directly (IN subqueries, correlated minimum) so that it is an
independent statement of what the Spark jobs compute.
"""

CLEAN_CTES = r"""
WITH clean_orders AS (
    SELECT DISTINCT
        CAST(order_id AS BIGINT) AS order_id,
        CAST(user_id AS BIGINT) AS user_id,
        eval_set,
        CAST(order_number AS SMALLINT) AS order_number,
        CAST(order_dow AS SMALLINT) AS order_dow,
        CAST(order_hour_of_day AS SMALLINT) AS order_hour_of_day,
        CASE WHEN days_since_prior_order IS NULL OR trim(days_since_prior_order) = '' THEN NULL
             WHEN regexp_full_match(trim(days_since_prior_order), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN CAST(round_even(CAST(trim(days_since_prior_order) AS DOUBLE), 0) AS SMALLINT)
        END AS days_since_prior_order
    FROM shop_orders
    WHERE eval_set IN ('prior', 'train', 'test')
      AND (days_since_prior_order IS NULL OR trim(days_since_prior_order) = ''
           OR regexp_full_match(trim(days_since_prior_order), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
),
clean_products AS (
    SELECT CAST(product_id AS BIGINT) AS product_id, product_name,
           CAST(aisle_id AS BIGINT) AS aisle_id, CAST(department_id AS BIGINT) AS department_id
    FROM products
    WHERE department_id IS NOT NULL
      AND department_id IN (SELECT department_id FROM departments)
      AND aisle_id IN (SELECT aisle_id FROM aisles)
),
raw_lines AS (
    SELECT 'prior' AS source, order_id, product_id, add_to_cart_order, reordered FROM order_products_prior
    UNION ALL
    SELECT 'train' AS source, order_id, product_id, add_to_cart_order, reordered FROM order_products_train
),
valid_lines AS (
    SELECT * FROM raw_lines
    WHERE order_id IN (SELECT order_id FROM clean_orders)
      AND product_id IN (SELECT product_id FROM clean_products)
),
clean_lines AS (
    SELECT CAST(order_id AS BIGINT) AS order_id, CAST(product_id AS BIGINT) AS product_id,
           CAST(add_to_cart_order AS SMALLINT) AS add_to_cart_order,
           bool_and(reordered = 1) AS reordered
    FROM valid_lines v
    WHERE add_to_cart_order = (SELECT min(w.add_to_cart_order) FROM valid_lines w
                               WHERE w.order_id = v.order_id AND w.product_id = v.product_id)
    GROUP BY 1, 2, 3
),
basket AS (
    SELECT l.*, o.user_id, o.eval_set, o.order_number, o.order_dow, o.order_hour_of_day,
           o.days_since_prior_order
    FROM clean_lines l JOIN clean_orders o USING (order_id)
)
"""

# Half-away-from-zero rounding of t / c to two decimals for non-negative t,
# stated in integers: floor((200 t + c) / (2 c)) / 100.
def round2(total: str, count: str, precision: int = 10) -> str:
    return (
        f"CAST(CAST(((200 * ({total}) + ({count})) // (2 * ({count}))) AS DECIMAL(38,0)) / 100 "
        f"AS DECIMAL({precision},2))"
    )
