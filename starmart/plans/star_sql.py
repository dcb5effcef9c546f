"""The star and its reports restated as plain SQL, for checking the Spark jobs on DuckDB.

Each constant is one statement over the raw feeds registered as views named
``raw_users``, ``raw_products`` and ``raw_carts``. They spell the load's rules
out row by row (window numbering, correlated lookups) with no regard for
scale, so they state what the jobs return, not how the jobs compute it.
"""

# Kept rows, violations, dimensions, facts and the labelled sales view.
STAR_CTES = """
WITH
users_checked AS (
  SELECT id AS user_id, email, username, address.city AS city, batch_seq, ord,
         id IS NULL AS r_null_id,
         address IS NULL AS r_null_address,
         coalesce(length(email) > 255, false) OR coalesce(length(username) > 100, false)
           OR coalesce(length(address.city) > 100, false) AS r_too_long
  FROM raw_users),
products_checked AS (
  SELECT id AS product_id, title, category, price, batch_seq, ord,
         id IS NULL AS r_null_id,
         coalesce(length(title) > 255, false) AS r_too_long,
         coalesce(abs(round(price, 2)) >= 100000000, false) AS r_price_overflow
  FROM raw_products),
kept_users AS (
  SELECT * FROM users_checked WHERE NOT (r_null_id OR r_null_address OR r_too_long)),
kept_products AS (
  SELECT * FROM products_checked WHERE NOT (r_null_id OR r_too_long OR r_price_overflow)),
user_last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY batch_seq DESC, ord DESC) AS rn
                 FROM kept_users) WHERE rn = 1),
user_first AS (
  SELECT user_id, batch_seq AS first_batch, ord AS first_ord FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY batch_seq, ord) AS rn FROM kept_users)
  WHERE rn = 1),
dim_users AS (
  SELECT CAST(row_number() OVER (ORDER BY f.first_batch, f.first_ord) AS BIGINT) AS user_key,
         l.user_id, l.email, l.username, l.city, f.first_batch
  FROM user_last l JOIN user_first f USING (user_id)),
product_last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY batch_seq DESC, ord DESC) AS rn
                 FROM kept_products) WHERE rn = 1),
product_first AS (
  SELECT product_id, batch_seq AS first_batch, ord AS first_ord FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY batch_seq, ord) AS rn FROM kept_products)
  WHERE rn = 1),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY f.first_batch, f.first_ord) AS BIGINT) AS product_key,
         l.product_id, l.title, l.category, CAST(round(l.price, 2) AS DECIMAL(10, 2)) AS price
  FROM product_last l JOIN product_first f USING (product_id)),
sale_prices AS (
  SELECT batch_seq, product_id, price AS sale_price FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_seq, product_id ORDER BY ord) AS rn FROM kept_products)
  WHERE rn = 1),
carts AS (
  SELECT ord, id AS cart_id, userId AS user_id, date AS date_text, products, batch_seq,
         CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS full_date
  FROM raw_carts),
lines AS (
  SELECT ord, batch_seq, pos, l.productId AS product_id, l.quantity AS quantity FROM (
    SELECT ord, batch_seq, generate_subscripts(products, 1) - 1 AS pos, unnest(products) AS l
    FROM carts WHERE products IS NOT NULL)),
line_rules AS (
  SELECT ln.*, p.sale_price, p.product_id IS NOT NULL AS listed,
         round(p.sale_price * ln.quantity, 2) AS amount
  FROM lines ln LEFT JOIN sale_prices p ON p.batch_seq = ln.batch_seq AND p.product_id = ln.product_id),
line_violations AS (
  SELECT ord, batch_seq, 'null_line_field' AS rule FROM line_rules WHERE product_id IS NULL OR quantity IS NULL
  UNION SELECT ord, batch_seq, 'unknown_product' FROM line_rules WHERE NOT listed
  UNION SELECT ord, batch_seq, 'unpriced_product' FROM line_rules WHERE listed AND sale_price IS NULL
  UNION SELECT ord, batch_seq, 'total_overflow' FROM line_rules WHERE abs(amount) >= 100000000),
cart_violations AS (
  SELECT ord, batch_seq, 'bad_date' AS rule FROM carts WHERE full_date IS NULL
  UNION ALL SELECT ord, batch_seq, 'null_products' FROM carts WHERE products IS NULL
  UNION ALL SELECT c.ord, c.batch_seq, 'unknown_user' FROM carts c
    WHERE len(c.products) >= 1 AND NOT EXISTS (
      SELECT 1 FROM kept_users u WHERE u.user_id = c.user_id AND u.batch_seq <= c.batch_seq)
  UNION ALL SELECT * FROM line_violations),
violations AS (
  SELECT 'raw_users' AS table_name, ord, batch_seq, 'null_id' AS rule FROM users_checked WHERE r_null_id
  UNION ALL SELECT 'raw_users', ord, batch_seq, 'null_address' FROM users_checked WHERE r_null_address
  UNION ALL SELECT 'raw_users', ord, batch_seq, 'too_long' FROM users_checked WHERE r_too_long
  UNION ALL SELECT 'raw_products', ord, batch_seq, 'null_id' FROM products_checked WHERE r_null_id
  UNION ALL SELECT 'raw_products', ord, batch_seq, 'too_long' FROM products_checked WHERE r_too_long
  UNION ALL SELECT 'raw_products', ord, batch_seq, 'price_overflow' FROM products_checked WHERE r_price_overflow
  UNION ALL SELECT 'raw_carts', ord, batch_seq, rule FROM cart_violations),
kept_carts AS (
  SELECT * FROM carts WHERE ord NOT IN (SELECT ord FROM cart_violations)),
fact_sales AS (
  SELECT CAST(row_number() OVER (ORDER BY c.batch_seq, c.ord, lr.pos) AS BIGINT) AS sales_key,
         c.batch_seq AS batch_id, u.user_key, p.product_key,
         CAST(year(c.full_date) * 10000 + month(c.full_date) * 100 + day(c.full_date) AS INTEGER) AS date_key,
         lr.quantity, CAST(lr.amount AS DECIMAL(10, 2)) AS total_price,
         c.user_id, lr.product_id, c.full_date
  FROM kept_carts c
  JOIN line_rules lr ON lr.ord = c.ord
  JOIN dim_users u ON u.user_id = c.user_id
  JOIN dim_products p ON p.product_id = lr.product_id),
dim_date AS (
  SELECT DISTINCT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
         full_date, CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
         CAST(year(full_date) AS INTEGER) AS year
  FROM kept_carts),
sales AS (
  SELECT f.sales_key, f.batch_id, u.user_id, u.username, u.city, p.product_id, p.title, p.category,
         d.full_date, d.year, d.month, f.quantity, f.total_price
  FROM fact_sales f
  JOIN dim_users u ON u.user_key = f.user_key
  JOIN dim_products p ON p.product_key = f.product_key
  JOIN dim_date d ON d.date_key = f.date_key)
"""

REVENUE = "CAST(sum(total_price) AS DECIMAL(38, 2))"
UNITS = "CAST(sum(quantity) AS BIGINT)"
LINES = "CAST(count(*) AS BIGINT)"

LANDING_VIOLATIONS = STAR_CTES + "SELECT table_name, ord, batch_seq, rule FROM violations"

VIOLATION_SUMMARY = STAR_CTES + """
SELECT batch_seq, table_name, rule, CAST(count(DISTINCT ord) AS BIGINT) AS rows
FROM violations GROUP BY batch_seq, table_name, rule"""

SET_ASIDE_CARTS = STAR_CTES + """
SELECT c.ord, c.cart_id, c.batch_seq, c.user_id, v.rules, CAST(len(c.products) AS INTEGER) AS line_count
FROM carts c JOIN (SELECT ord, list_sort(list(DISTINCT rule)) AS rules FROM violations
                   WHERE table_name = 'raw_carts' GROUP BY ord) v USING (ord)"""

BUILD_DIM_USERS = STAR_CTES + "SELECT user_key, user_id, email, username, city FROM dim_users"

BUILD_DIM_PRODUCTS = STAR_CTES + "SELECT product_key, product_id, title, category, price FROM dim_products"

BUILD_DIM_DATE = STAR_CTES + "SELECT date_key, full_date, day, month, year FROM dim_date"

LOAD_LANDINGS = STAR_CTES + """
SELECT sales_key, batch_id, user_key, product_key, date_key, quantity, total_price FROM fact_sales"""

STAR_JOIN = STAR_CTES + "SELECT * FROM sales"

TOTAL_REVENUE = STAR_CTES + f"SELECT {REVENUE} AS revenue, {UNITS} AS units, {LINES} AS line_count FROM sales"

REVENUE_TREND = STAR_CTES + f"""
SELECT full_date, {REVENUE} AS revenue, {UNITS} AS units FROM sales GROUP BY full_date"""

MONTHLY_PERFORMANCE = STAR_CTES + f"""
SELECT year, month, {REVENUE} AS revenue, {UNITS} AS units, {LINES} AS line_count
FROM sales GROUP BY year, month"""

REVENUE_BY_CATEGORY = STAR_CTES + f"""
SELECT category, {REVENUE} AS revenue, {UNITS} AS units FROM sales GROUP BY category"""

REVENUE_BY_CITY = STAR_CTES + f"SELECT city, {REVENUE} AS revenue, {UNITS} AS units FROM sales GROUP BY city"

CUSTOMER_PURCHASE_DISTRIBUTION = STAR_CTES + f"""
SELECT user_id, username, {LINES} AS line_count, {UNITS} AS units, {REVENUE} AS revenue,
       CAST(sum(total_price) AS DOUBLE) / nullif(CAST((SELECT sum(total_price) FROM sales) AS DOUBLE), 0)
         AS revenue_share
FROM sales GROUP BY user_id, username"""

REVENUE_SEASONALITY = STAR_CTES + f"""
SELECT month, CAST(count(*) AS BIGINT) AS year_count, CAST(sum(revenue) AS DECIMAL(38, 2)) AS revenue,
       CAST(sum(revenue) AS DOUBLE) / count(*) AS avg_revenue
FROM (SELECT year, month, {REVENUE} AS revenue FROM sales GROUP BY year, month) GROUP BY month"""

REVENUE_GROWTH = STAR_CTES + f"""
, monthly AS (SELECT year, month, {REVENUE} AS revenue FROM sales GROUP BY year, month)
SELECT m.year, m.month, m.revenue, p.revenue AS prev_revenue,
       CAST(m.revenue AS DOUBLE) / nullif(CAST(p.revenue AS DOUBLE), 0) - 1 AS growth
FROM monthly m LEFT JOIN monthly p ON p.year * 12 + p.month = m.year * 12 + m.month - 1"""

TOP_PRODUCTS = STAR_CTES + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INTEGER) AS rank, product_id, title, units, revenue
  FROM (SELECT product_id, title, {UNITS} AS units, {REVENUE} AS revenue FROM sales GROUP BY product_id, title))
WHERE rank <= 10"""

TOP_PRODUCTS_BY_REVENUE = STAR_CTES + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, product_id, title, units, revenue
  FROM (SELECT product_id, title, {UNITS} AS units, {REVENUE} AS revenue FROM sales GROUP BY product_id, title))
WHERE rank <= 10"""

TOP_CUSTOMERS = STAR_CTES + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, user_id) AS INTEGER) AS rank, user_id, username, city, revenue
  FROM (SELECT user_id, username, city, {REVENUE} AS revenue FROM sales GROUP BY user_id, username, city))
WHERE rank <= 10"""

SLICE_SALES = STAR_CTES + """
SELECT sales_key, user_id, product_id, full_date, quantity, total_price FROM sales
WHERE category = 'kitchen' AND full_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'"""

REVENUE_BY_CATEGORY_MONTH = STAR_CTES + f"""
SELECT year, month, category, {REVENUE} AS revenue, {UNITS} AS units FROM sales GROUP BY year, month, category"""

REVENUE_BY_CITY_CATEGORY = STAR_CTES + f"""
SELECT city, category, {REVENUE} AS revenue, {UNITS} AS units FROM sales GROUP BY city, category"""

TOP_PRODUCTS_PER_CATEGORY = STAR_CTES + f"""
SELECT * FROM (
  SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
         product_id, title, revenue
  FROM (SELECT category, product_id, title, {REVENUE} AS revenue FROM sales GROUP BY category, product_id, title))
WHERE rank <= 3"""

TOP_CUSTOMERS_PER_CITY = STAR_CTES + f"""
SELECT * FROM (
  SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY revenue DESC, user_id) AS INTEGER) AS rank,
         user_id, username, revenue
  FROM (SELECT city, user_id, username, {REVENUE} AS revenue FROM sales GROUP BY city, user_id, username))
WHERE rank <= 3"""

REVENUE_BY_LANDING = STAR_CTES + f"""
SELECT batch_id, {LINES} AS fact_rows, {UNITS} AS units, {REVENUE} AS revenue FROM sales GROUP BY batch_id"""

BUYERS_PER_MONTH = STAR_CTES + """
SELECT year, month, CAST(count(DISTINCT user_id) AS BIGINT) AS buyers FROM sales GROUP BY year, month"""

CUMULATIVE_REVENUE = STAR_CTES + f"""
SELECT full_date, revenue,
       CAST(sum(revenue) OVER (ORDER BY full_date) AS DECIMAL(38, 2)) AS cumulative_revenue
FROM (SELECT full_date, {REVENUE} AS revenue FROM sales GROUP BY full_date)"""

CUSTOMER_MONTHLY_REVENUE = STAR_CTES + f"""
SELECT user_id, year, month, {LINES} AS line_count, {REVENUE} AS revenue FROM sales GROUP BY user_id, year, month"""

CATEGORY_SHARE_BY_MONTH = STAR_CTES + f"""
SELECT year, month, category, {REVENUE} AS revenue,
       CAST(sum(total_price) AS DOUBLE) / nullif(CAST(any_value(month_total) AS DOUBLE), 0) AS share
FROM (SELECT *, sum(total_price) OVER (PARTITION BY year, month) AS month_total FROM sales)
GROUP BY year, month, category"""

QUANTITY_ANOMALIES = STAR_CTES + """
SELECT batch_id, CAST(count(*) FILTER (WHERE quantity = 0) AS BIGINT) AS zero_lines,
       CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS negative_lines,
       CAST(coalesce(sum(total_price) FILTER (WHERE quantity < 0), 0) AS DECIMAL(38, 2)) AS negative_revenue
FROM sales GROUP BY batch_id"""

LATE_SALES = STAR_CTES + """
SELECT batch_id,
       CAST(count(*) FILTER (WHERE full_date < make_date(2024, batch_id, 1)) AS BIGINT) AS late_lines,
       CAST(coalesce(sum(total_price) FILTER (WHERE full_date < make_date(2024, batch_id, 1)), 0)
            AS DECIMAL(38, 2)) AS late_revenue,
       min(full_date) AS oldest_date
FROM sales GROUP BY batch_id"""

UNSOLD_PRODUCTS = STAR_CTES + "SELECT product_id, title, category FROM dim_products WHERE price IS NULL"

LANDING_PRICE_LIST = STAR_CTES + """
SELECT p.batch_seq, p.product_id, p.sale_price AS price, c.copies
FROM sale_prices p JOIN (SELECT batch_seq, product_id, CAST(count(*) AS BIGINT) AS copies
                         FROM kept_products GROUP BY batch_seq, product_id) c USING (batch_seq, product_id)"""

PRODUCT_PRICE_CHANGES = STAR_CTES + """
SELECT product_id, batch_seq, old_price, new_price FROM (
  SELECT product_id, batch_seq, sale_price AS new_price,
         lag(sale_price) OVER (PARTITION BY product_id ORDER BY batch_seq) AS old_price,
         row_number() OVER (PARTITION BY product_id ORDER BY batch_seq) AS n
  FROM sale_prices)
WHERE n > 1 AND old_price IS DISTINCT FROM new_price"""

CATEGORY_VARIANTS = STAR_CTES + """
SELECT normalized, variant, rows FROM (
  SELECT lower(trim(category)) AS normalized, category AS variant, CAST(count(*) AS BIGINT) AS rows,
         count(*) OVER (PARTITION BY lower(trim(category))) AS variants
  FROM kept_products WHERE category IS NOT NULL GROUP BY category)
WHERE variants >= 2"""

STAGE_USERS = STAR_CTES + """
SELECT l.user_id, l.email, l.username, l.city, s.first_ord, s.copies FROM
  (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ord DESC) AS r
                  FROM kept_users WHERE batch_seq = 5) WHERE r = 1) l
  JOIN (SELECT user_id, min(ord) AS first_ord, CAST(count(*) AS BIGINT) AS copies
        FROM kept_users WHERE batch_seq = 5 GROUP BY user_id) s USING (user_id)"""

STAGE_PRODUCTS = STAR_CTES + """
SELECT l.product_id, l.title, l.category, CAST(round(l.price, 2) AS DECIMAL(10, 2)) AS dim_price,
       sp.sale_price, s.first_ord FROM
  (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ord DESC) AS r
                  FROM kept_products WHERE batch_seq = 5) WHERE r = 1) l
  JOIN (SELECT product_id, min(ord) AS first_ord FROM kept_products WHERE batch_seq = 5 GROUP BY product_id) s
    USING (product_id)
  JOIN (SELECT product_id, sale_price FROM sale_prices WHERE batch_seq = 5) sp USING (product_id)"""

STAGE_FACT_SALES = STAR_CTES + """
SELECT c.ord, CAST(lr.pos AS INTEGER) AS pos, c.user_id, lr.product_id,
       CAST(year(c.full_date) * 10000 + month(c.full_date) * 100 + day(c.full_date) AS INTEGER) AS date_key,
       lr.quantity, CAST(lr.amount AS DECIMAL(10, 2)) AS total_price
FROM kept_carts c JOIN line_rules lr ON lr.ord = c.ord WHERE c.batch_seq = 5"""

STAGE_DATES = STAR_CTES + """
SELECT DISTINCT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
       full_date, CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
       CAST(year(full_date) AS INTEGER) AS year,
       full_date NOT IN (SELECT full_date FROM kept_carts WHERE batch_seq < 5) AS is_new
FROM kept_carts WHERE batch_seq = 5"""

CART_LINES = """
SELECT ord, CAST(pos AS INTEGER) AS line_pos, cart_id, batch_seq, user_id, date_text,
       l.productId AS product_id, l.quantity AS quantity FROM (
  SELECT ord, id AS cart_id, batch_seq, userId AS user_id, date AS date_text,
         generate_subscripts(products, 1) - 1 AS pos, unnest(products) AS l
  FROM raw_carts WHERE products IS NOT NULL)"""

REDELIVERED_CARTS = """
SELECT id AS cart_id, CAST(count(*) AS BIGINT) AS copies, min(batch_seq) AS first_batch, max(batch_seq) AS last_batch,
       count(DISTINCT to_json({'u': userId, 'd': date, 'p': products})) = 1 AS identical
FROM raw_carts GROUP BY id HAVING count(*) > 1"""

REPEATED_CART_LINES = """
SELECT ord, any_value(cart_id) AS cart_id, any_value(batch_seq) AS batch_seq, product_id, quantity,
       CAST(count(*) AS BIGINT) AS times
FROM (SELECT ord, id AS cart_id, batch_seq, unnest(products, recursive := true) FROM raw_carts)
  AS t(ord, cart_id, batch_seq, product_id, quantity)
WHERE product_id IS NOT NULL AND quantity IS NOT NULL
GROUP BY ord, product_id, quantity HAVING count(*) >= 2"""

USER_CHANGES_PER_LANDING = STAR_CTES + """
, per_landing AS (
  SELECT user_id, batch_seq, to_json({'e': email, 'u': username, 'c': city}) AS after FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, batch_seq ORDER BY ord DESC) AS r FROM kept_users)
  WHERE r = 1),
flagged AS (
  SELECT batch_seq, lag(after) OVER (PARTITION BY user_id ORDER BY batch_seq) AS before, after FROM per_landing)
SELECT k.batch_seq, k.kept_rows,
       CAST(coalesce(f.new_ids, 0) AS BIGINT) AS new_users, CAST(coalesce(f.changed, 0) AS BIGINT) AS changed_users
FROM (SELECT batch_seq, CAST(count(*) AS BIGINT) AS kept_rows FROM kept_users GROUP BY batch_seq) k
LEFT JOIN (SELECT batch_seq, count(*) FILTER (WHERE before IS NULL) AS new_ids,
                  count(*) FILTER (WHERE before IS NOT NULL AND before <> after) AS changed
           FROM flagged GROUP BY batch_seq) f USING (batch_seq)"""

PRODUCT_CHANGES_PER_LANDING = STAR_CTES + """
, per_landing AS (
  SELECT product_id, batch_seq,
         to_json({'t': title, 'c': category, 'p': CAST(round(price, 2) AS DECIMAL(10, 2))}) AS after FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, batch_seq ORDER BY ord DESC) AS r FROM kept_products)
  WHERE r = 1),
flagged AS (
  SELECT batch_seq, lag(after) OVER (PARTITION BY product_id ORDER BY batch_seq) AS before, after FROM per_landing)
SELECT k.batch_seq, k.kept_rows,
       CAST(coalesce(f.new_ids, 0) AS BIGINT) AS new_products,
       CAST(coalesce(f.changed, 0) AS BIGINT) AS changed_products
FROM (SELECT batch_seq, CAST(count(*) AS BIGINT) AS kept_rows FROM kept_products GROUP BY batch_seq) k
LEFT JOIN (SELECT batch_seq, count(*) FILTER (WHERE before IS NULL) AS new_ids,
                  count(*) FILTER (WHERE before IS NOT NULL AND before <> after) AS changed
           FROM flagged GROUP BY batch_seq) f USING (batch_seq)"""

DIM_USERS_AS_OF_LANDING = STAR_CTES.replace("FROM raw_users)", "FROM raw_users WHERE batch_seq <= 6)") + """
SELECT user_key, user_id, email, username, city FROM dim_users"""

DIM_PRODUCTS_AS_OF_LANDING = STAR_CTES.replace("FROM raw_products)", "FROM raw_products WHERE batch_seq <= 6)") + """
SELECT product_key, product_id, title, category, price FROM dim_products"""

REVENUE_BY_WEEKDAY = STAR_CTES + f"""
SELECT CAST(isodow(full_date) AS INTEGER) AS weekday, {REVENUE} AS revenue, {UNITS} AS units, {LINES} AS line_count
FROM sales GROUP BY isodow(full_date)"""

AVERAGE_LINE_VALUE_BY_CATEGORY = STAR_CTES + f"""
SELECT category, {LINES} AS line_count, {REVENUE} AS revenue,
       CAST(sum(total_price) AS DOUBLE) / count(*) AS mean_line_value,
       min(total_price) AS min_line_value, max(total_price) AS max_line_value,
       stddev_samp(total_price) AS stddev_line_value
FROM sales GROUP BY category"""

SET_ASIDE_USERS = STAR_CTES + """
SELECT u.*, v.rules
FROM raw_users u JOIN (SELECT ord, list_sort(list(DISTINCT rule)) AS rules FROM violations
                       WHERE table_name = 'raw_users' GROUP BY ord) v USING (ord)"""


AVERAGE_ORDER_VALUE = STAR_CTES + """
SELECT CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(value) AS DECIMAL(38, 2)) AS revenue,
       CAST(sum(value) AS DOUBLE) / count(*) AS avg_order_value
FROM kept_carts JOIN (SELECT ord, sum(amount) AS value FROM line_rules GROUP BY ord) USING (ord)
GROUP BY ALL"""

COHORT_RETENTION = STAR_CTES + """
, active AS (SELECT DISTINCT user_id, year * 12 + month - 1 AS m FROM sales),
firsts AS (SELECT user_id, min(m) AS c FROM active GROUP BY user_id)
SELECT CAST(c // 12 AS INTEGER) AS cohort_year, CAST(c % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(m - c AS INTEGER) AS months_since, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM firsts f WHERE f.c = firsts.c) AS retention
FROM active JOIN firsts USING (user_id) GROUP BY c, m"""

PRODUCTS_BOUGHT_TOGETHER = STAR_CTES + """
, held AS (SELECT DISTINCT ord, l.product_id FROM kept_carts JOIN lines l USING (ord)),
single AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS carts
          FROM held a JOIN held b ON a.ord = b.ord AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, carts,
       CAST(carts AS DOUBLE) * (SELECT count(DISTINCT ord) FROM held) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN single x ON x.product_id = product_a JOIN single y ON y.product_id = product_b"""

SALES_AS_SOLD = STAR_CTES + """
, user_states AS (
  SELECT b.batch_id, u.user_id, u.username, u.city,
         row_number() OVER (PARTITION BY b.batch_id, u.user_id ORDER BY u.batch_seq DESC, u.ord DESC) AS rn
  FROM (SELECT DISTINCT batch_id FROM fact_sales) b JOIN kept_users u ON u.batch_seq <= b.batch_id),
product_states AS (
  SELECT b.batch_id, p.product_id, p.title, p.category,
         row_number() OVER (PARTITION BY b.batch_id, p.product_id ORDER BY p.batch_seq DESC, p.ord DESC) AS rn
  FROM (SELECT DISTINCT batch_id FROM fact_sales) b JOIN kept_products p ON p.batch_seq <= b.batch_id)
SELECT f.sales_key, f.batch_id, f.user_id, u.username, u.city, f.product_id, p.title, p.category,
       f.full_date, f.quantity, f.total_price
FROM fact_sales f
JOIN user_states u ON u.batch_id = f.batch_id AND u.user_id = f.user_id AND u.rn = 1
JOIN product_states p ON p.batch_id = f.batch_id AND p.product_id = f.product_id AND p.rn = 1"""

SET_ASIDE_PRODUCTS = STAR_CTES + """
SELECT p.ord, p.batch_seq, p.id AS product_id, p.title, p.category, p.price, v.rules
FROM raw_products p JOIN (SELECT ord, list_sort(list(DISTINCT rule)) AS rules FROM violations
                          WHERE table_name = 'raw_products' GROUP BY ord) v USING (ord)"""

# Carts that only lacked their buyer, once a later landing has brought the buyer.
RECOVERED_CARTS = STAR_CTES + """
SELECT c.ord, CAST(lr.pos AS INTEGER) AS line_pos, c.cart_id, c.batch_seq, u.first_batch AS recovered_in, c.user_id,
       lr.product_id, CAST(strftime(c.full_date, '%Y%m%d') AS INTEGER) AS date_key, lr.quantity,
       CAST(lr.amount AS DECIMAL(10, 2)) AS total_price
FROM carts c JOIN line_rules lr USING (ord) JOIN dim_users u ON u.user_id = c.user_id
WHERE c.ord IN (SELECT ord FROM cart_violations GROUP BY ord HAVING min(rule) = 'unknown_user' AND max(rule) = 'unknown_user')"""

# What the final star has beyond the star after landing 6. Facts and dates are only added, in the order of landings.
STAR_CHANGES = STAR_CTES + f"""
, old_users AS ({DIM_USERS_AS_OF_LANDING}), old_products AS ({DIM_PRODUCTS_AS_OF_LANDING})
SELECT 'dim_users' AS table_name, n.user_key AS row_key, CASE WHEN o.user_key IS NULL THEN 'insert' ELSE 'update' END AS change
FROM dim_users n LEFT JOIN old_users o USING (user_key)
WHERE o.user_key IS NULL OR (n.email, n.username, n.city) IS DISTINCT FROM (o.email, o.username, o.city)
UNION ALL SELECT 'dim_products', n.product_key, CASE WHEN o.product_key IS NULL THEN 'insert' ELSE 'update' END
FROM dim_products n LEFT JOIN old_products o USING (product_key)
WHERE o.product_key IS NULL OR (n.title, n.category, n.price) IS DISTINCT FROM (o.title, o.category, o.price)
UNION ALL SELECT 'dim_date', date_key, 'insert' FROM dim_date
WHERE full_date NOT IN (SELECT full_date FROM kept_carts WHERE batch_seq <= 6)
UNION ALL SELECT 'fact_sales', sales_key, 'insert' FROM fact_sales WHERE batch_id > 6"""

# Carts that only lack a known buyer, and the landing that brings the buyer.
WAITING_CARTS = STAR_CTES + """
SELECT c.ord, c.cart_id, c.batch_seq, c.user_id, u.first_batch AS released_in
FROM carts c LEFT JOIN dim_users u ON u.user_id = c.user_id
WHERE c.ord IN (SELECT ord FROM cart_violations GROUP BY ord HAVING min(rule) = 'unknown_user' AND max(rule) = 'unknown_user')"""

# Revenue per category after every landing, under the categories that products have by then.
CATEGORY_REVENUE_BY_LANDING = STAR_CTES + f"""
, landings AS (SELECT batch_seq FROM raw_users UNION SELECT batch_seq FROM raw_products UNION SELECT batch_seq FROM raw_carts),
named AS (
  SELECT l.batch_seq, p.product_id, p.category
  FROM landings l JOIN kept_products p ON p.batch_seq <= l.batch_seq
  QUALIFY row_number() OVER (PARTITION BY l.batch_seq, p.product_id ORDER BY p.batch_seq DESC, p.ord DESC) = 1)
SELECT n.batch_seq, n.category, {REVENUE} AS revenue, {UNITS} AS units
FROM named n JOIN fact_sales f ON f.product_id = n.product_id AND f.batch_id <= n.batch_seq
GROUP BY n.batch_seq, n.category"""

# Exact distinct buyers of every range of months with sales.
BUYERS_IN_ANY_PERIOD = STAR_CTES + """
, months AS (SELECT DISTINCT date_trunc('month', full_date)::DATE AS month FROM sales)
SELECT a.month AS from_month, b.month AS to_month, count(DISTINCT user_id) AS buyers
FROM months a JOIN months b ON a.month <= b.month JOIN sales ON date_trunc('month', full_date) BETWEEN a.month AND b.month
GROUP BY ALL"""
