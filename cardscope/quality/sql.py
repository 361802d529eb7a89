"""DuckDB reference queries for the data-quality checks at the default run date."""

from cardscope.operators.sql import (
    BUYS,
    UNNEST_SITES,
    ISSUES,
    OFFERS,
    ON_SITES,
    PRODUCT_NAME,
    ROW_SPEND,
    WINDOW,
    rounded_quotient_sql,
)

_PROFILED_COLUMNS = {
    "proposals": ("customer_id", "site", "product_id", "created_at"),
    "accounts": ("account_id", "site", "product_id", "created_at"),
    "purchases": (
        "account_id",
        "site",
        "card_type",
        "op_type",
        "status",
        "amount_usd",
        "op_at",
    ),
}
_UNEXPECTED_VALUE_CONDITIONS = {
    "site": f"NOT {ON_SITES}",
    "product_id": "product_id NOT BETWEEN 1 AND 9",
    "card_type": "card_type NOT IN ('contactless', 'virtual')",
    "amount_usd": "amount_usd < 0",
    "created_at": "created_at < '2020-01-01'",
    "op_at": "op_at < '2020-01-01'",
}

SOURCE_PROFILE = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(DISTINCT row({", ".join(columns)})) AS repeated_rows,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           count(*) FILTER ({_UNEXPECTED_VALUE_CONDITIONS.get(column, "false")}) AS unexpected_count
    FROM {table}
    """ for table, columns in _PROFILED_COLUMNS.items() for column in columns)

PRODUCT_LABELS = f"""
SELECT product_id, {PRODUCT_NAME} AS product_name,
       coalesce(product_id BETWEEN 1 AND 9, false) AS is_known,
       count(*) FILTER (is_proposal) AS proposal_rows, count(*) FILTER (NOT is_proposal) AS account_rows
FROM (
    SELECT product_id, true AS is_proposal FROM proposals
    UNION ALL SELECT product_id, false FROM accounts
)
GROUP BY product_id
"""

MART_RECONCILIATION = f"""
SELECT table_name,
       CASE WHEN happened IS NULL THEN 'undated'
            WHEN happened < '2023-03-01' THEN 'before_window'
            WHEN happened >= '2024-03-01' THEN 'after_window'
            WHEN counts IS NOT TRUE THEN 'not_approved_purchase'
            WHEN site IS NULL OR NOT {ON_SITES} THEN 'hidden_site'
            ELSE 'reported' END AS outcome,
       count(*) AS row_count, sum(amount)::DOUBLE AS amount_usd
FROM (
    SELECT 'purchases' AS table_name, site, op_at AS happened, coalesce(amount_usd, 0) AS amount,
           op_type = 'purchase' AND status = 'approved' AS counts
    FROM purchases
    UNION ALL SELECT 'proposals', site, created_at, NULL, true FROM proposals
    UNION ALL SELECT 'accounts', site, created_at, NULL, true FROM accounts
)
GROUP BY ALL
"""

DUPLICATE_ACCOUNT_IMPACT = f"""
SELECT month, site, count(*) AS account_rows, count(*) FILTER (place = 1) AS kept_rows,
       sum(spend)::DOUBLE AS spend_all_usd,
       coalesce(sum(spend) FILTER (place = 1), 0)::DOUBLE AS spend_kept_usd
FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY created_at, site NULLS LAST) AS place
    FROM {ROW_SPEND} WHERE account_id IS NOT NULL
)
GROUP BY ALL
"""

EARLY_SPEND_MATURITY = f"""
SELECT month, site, count(*) AS accounts, count(*) FILTER (is_mature) AS mature_accounts,
       {rounded_quotient_sql("sum(spend)", "count(*)")} AS avg_so_far_usd,
       {rounded_quotient_sql("sum(spend) FILTER (is_mature)", "count(*) FILTER (is_mature)")} AS mature_avg_usd
FROM (
    SELECT a.month, a.site, a.product_id, a.account_id, coalesce(sum(amount_usd), 0) AS spend,
           bool_and(a.day + 30 < '2024-03-15') AS is_mature
    FROM {ISSUES} a
    LEFT JOIN {BUYS} b
      ON b.account_id = a.account_id AND b.day - a.day BETWEEN 0 AND 30 AND b.day < '2024-03-15'
         AND (b.loaded_at IS NULL OR b.loaded_at < '2024-03-15')
    WHERE a.day {WINDOW} AND (a.loaded_at IS NULL OR a.loaded_at < '2024-03-15') GROUP BY ALL
)
GROUP BY month, site
"""

PURCHASE_ACCOUNT_AUDIT = f"""
SELECT month, finding, count(*) AS transactions, count(DISTINCT account_id) AS accounts,
       coalesce(sum(amount_usd), 0)::DOUBLE AS volume_usd
FROM (
    SELECT *, CASE
        WHEN account_id IS NULL THEN 'null_account'
        WHEN NOT EXISTS (FROM accounts a WHERE a.account_id = b.account_id) THEN 'unknown_account'
        WHEN day < (SELECT min(created_at)::DATE FROM accounts a WHERE a.account_id = b.account_id)
            THEN 'before_issue'
        WHEN NOT EXISTS (FROM accounts a WHERE a.account_id = b.account_id AND a.site = b.site)
            THEN 'other_site'
        ELSE 'ok' END AS finding
    FROM {BUYS} b WHERE day {WINDOW}
)
GROUP BY ALL
"""

LATE_ROW_RESTATEMENT = f"""
SELECT table_name, month,
       count(*) FILTER (loaded_at IS NULL OR loaded_at < last_day(day) + 1) AS rows_at_close,
       count(*) FILTER (loaded_at IS NULL OR loaded_at < last_day(day) + 8) AS rows_after_7_days,
       count(*) FILTER (loaded_at IS NULL OR loaded_at < last_day(day) + 31) AS rows_after_30_days,
       count(*) AS rows_final,
       list_sort(list(loaded_at::DATE - day), 'ASC', 'NULLS LAST')
           [(99 * count(loaded_at) + 99) // 100]::INT AS p99_delay_days
FROM (
    SELECT 'proposals' AS table_name, month, day, loaded_at FROM {OFFERS}
    UNION ALL SELECT 'accounts', month, day, loaded_at FROM {ISSUES}
    UNION ALL SELECT 'purchases', month, day, loaded_at FROM {BUYS}
)
WHERE day {WINDOW} GROUP BY table_name, month
"""

DAILY_TRANSACTION_ANOMALIES = f"""
WITH counts AS (SELECT site, day, count(*) AS n FROM {BUYS} GROUP BY ALL),
weeks AS (
    SELECT d.site, d.op_date, back, coalesce(n, 0) AS n
    FROM (
        SELECT *, unnest(range(9))::INT AS back FROM (
            SELECT d::DATE AS op_date, {UNNEST_SITES} AS site
            FROM generate_series(DATE '2023-03-01', DATE '2024-02-29', INTERVAL 1 DAY) AS t(d)
        )
    ) d
    LEFT JOIN counts c ON c.site = d.site AND c.day = d.op_date - 7 * back
), days AS (
    SELECT site, op_date, max(n) FILTER (back = 0) AS transactions, expected,
           median(abs(n - expected)) FILTER (back > 0) AS spread
    FROM weeks
    JOIN (SELECT site, op_date, median(n) AS expected FROM weeks WHERE back > 0 GROUP BY ALL)
    USING (site, op_date)
    GROUP BY ALL
)
SELECT *, CASE WHEN abs(transactions - expected) <= greatest(5 * spread, expected / 4, 5) THEN 'normal'
               WHEN transactions > expected THEN 'high' ELSE 'low' END AS verdict
FROM days
"""
