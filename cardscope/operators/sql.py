"""DuckDB reference SQL for this package's queries at the default run date.

The SQL favors simplicity over performance, and the tests compare each query against it. The
fragments at the top are shared with the reference SQL in other packages.
"""

WINDOW = "BETWEEN DATE '2023-03-01' AND DATE '2024-02-29'"
ON_SITES = "site IN ('MLA', 'MLB', 'MLM')"
UNNEST_SITES = "unnest(['MLA', 'MLB', 'MLM'])"

MONTHS = """(
    SELECT first_day::DATE AS first_day, strftime(first_day, '%Y-%m') AS month
    FROM generate_series(DATE '2023-03-01', DATE '2024-02-01', INTERVAL 1 MONTH) AS t(first_day)
)"""

PRODUCT_NAME = """CASE WHEN product_id BETWEEN 1 AND 9
    THEN ['Full Brasil', 'Full México', 'Colateral Brasil', 'PJ Brasil', 'Micro Brasil',
          'Express México', 'Micro México', 'Full Argentina', 'PJ México'][product_id]
    ELSE product_id::VARCHAR END"""

# The three source tables with `day` and `month` added. `BUYS` includes only approved purchases.
OFFERS = "(SELECT *, created_at::DATE AS day, strftime(created_at, '%Y-%m') AS month FROM proposals)"
ISSUES = "(SELECT *, created_at::DATE AS day, strftime(created_at, '%Y-%m') AS month FROM accounts)"
BUYS = """(
    SELECT *, op_at::DATE AS day, strftime(op_at, '%Y-%m') AS month
    FROM purchases WHERE op_type = 'purchase' AND status = 'approved'
)"""

ORIGINAL_ACCOUNTS = f"""(
    SELECT * FROM {ISSUES} WHERE account_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY created_at, site NULLS LAST, product_id NULLS LAST
    ) = 1
)"""


def rounded_quotient_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a rounded quotient using integer arithmetic, since DuckDB divides decimals as doubles."""
    dividend = f"(({numerator}) * 10000)::HUGEINT"
    divisor = f"(nullif({denominator}, 0) * 100)::HUGEINT"
    return f"sign({dividend}) * ((2 * abs({dividend}) + {divisor}) // (2 * {divisor})) / 100"


def for_window(sql: str, start_date: str, end_date: str) -> str:
    """Replace the default report window in `sql` with the given date range."""
    return sql.replace(WINDOW, f"BETWEEN DATE '{start_date}' AND DATE '{end_date}'")


TRAILING_MONTHS = (
    f"SELECT customer_id, site, product_id, created_at FROM {OFFERS} WHERE day {WINDOW}"
)

FIRST_SEEN = """
SELECT customer_id, site, min(created_at) AS first_at,
       date_trunc('month', min(created_at))::DATE AS first_month
FROM proposals WHERE created_at >= '2020-01-01'
GROUP BY customer_id, site
"""

FIRST_MONTH_TAGS = f"""
SELECT customer_id, site, product_id, created_at, first_month,
       coalesce(first_month = date_trunc('month', created_at), false) AS is_first
FROM {OFFERS} LEFT JOIN ({FIRST_SEEN}) USING (customer_id, site)
WHERE day {WINDOW}
"""

COHORT_SIZES = f"""
WITH firsts AS ({FIRST_SEEN})
SELECT strftime(first_month, '%Y-%m') AS month, site, new_customers,
       (SELECT count(*) FROM firsts f
        WHERE f.site IS NOT DISTINCT FROM c.site AND f.first_month <= c.first_month
       ) AS customers_to_date
FROM (SELECT first_month, site, count(*) AS new_customers FROM firsts GROUP BY ALL) c
WHERE first_month {WINDOW}
"""

EARLY_PURCHASE_MATCHES = f"""
SELECT a.account_id, a.site, a.product_id, a.created_at, b.op_at,
       b.amount_usd::DOUBLE AS amount_usd, (b.day - a.day)::INT AS day_number
FROM {ISSUES} a LEFT JOIN {BUYS} b ON b.account_id = a.account_id AND b.day - a.day BETWEEN 0 AND 30
WHERE a.day {WINDOW}
"""

# Each account row in the window with the `transactions` and exact `spend` of its matching purchases.
ROW_SPEND = f"""(
    SELECT a.*, collected.* FROM {ISSUES} a, LATERAL (
        SELECT count(*) AS transactions, coalesce(sum(amount_usd), 0) AS spend
        FROM {BUYS} b WHERE b.account_id = a.account_id AND b.day - a.day BETWEEN 0 AND 30
    ) collected
    WHERE a.day {WINDOW}
)"""

ACCOUNT_SPEND = f"""
SELECT account_id, site, product_id, month,
       sum(transactions)::BIGINT AS transactions, sum(spend)::DOUBLE AS spend_usd
FROM {ROW_SPEND} GROUP BY ALL
"""
