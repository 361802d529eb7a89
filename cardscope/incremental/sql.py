"""DuckDB reference queries that fully recompute the expected results of the incremental jobs."""

from cardscope.operators.sql import BUYS, ISSUES, MONTHS, WINDOW, rounded_quotient_sql

_BASE_LOAD_FILTER = "(loaded_at IS NULL OR loaded_at < '2024-01-01')"

CURRENT_OPERATIONS = """(
    SELECT * FROM purchase_changes
    QUALIFY row_number() OVER (PARTITION BY op_id ORDER BY change_id DESC) = 1
            AND change_kind <> 'delete'
)"""

PURCHASE_CHANGES_MERGE = f"""
SELECT op_id, change_id, account_id, site, card_type, op_type, status,
       amount_usd::DOUBLE AS amount_usd, op_at
FROM {CURRENT_OPERATIONS}
"""

ACCOUNTS_UPSERT = """
SELECT account_id, site, product_id, created_at, loaded_at,
       count(*) OVER (PARTITION BY account_id) AS source_rows
FROM accounts WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id
    ORDER BY loaded_at DESC NULLS LAST, created_at DESC NULLS LAST,
             product_id DESC NULLS LAST, site DESC NULLS LAST
) = 1
"""

ACCOUNT_PRODUCT_HISTORY = """
WITH states AS (
    SELECT * FROM accounts WHERE account_id IS NOT NULL AND loaded_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, loaded_at
        ORDER BY created_at DESC NULLS LAST, product_id DESC NULLS LAST, site DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT * FROM states WINDOW loads AS (PARTITION BY account_id ORDER BY loaded_at)
    QUALIFY row_number() OVER loads = 1 OR site IS DISTINCT FROM lag(site) OVER loads
            OR product_id IS DISTINCT FROM lag(product_id) OVER loads
)
SELECT account_id, (row_number() OVER loads)::INT AS version, site, product_id,
       loaded_at AS valid_from, lead(loaded_at) OVER loads AS valid_to
FROM changes WINDOW loads AS (PARTITION BY account_id ORDER BY loaded_at)
"""

FIRST_SEEN_INCREMENTAL = f"""
SELECT *, CASE WHEN base_first_month IS NULL THEN 'inserted'
               WHEN first_month < base_first_month THEN 'moved_earlier'
               ELSE 'unchanged' END AS change
FROM (
    SELECT customer_id, site, date_trunc('month', min(created_at))::DATE AS first_month,
           date_trunc('month', min(created_at) FILTER ({_BASE_LOAD_FILTER}))::DATE AS base_first_month
    FROM proposals WHERE created_at >= '2020-01-01' GROUP BY customer_id, site
)
"""

VOLUME_INCREMENTAL = f"""
SELECT month, site, card_type, round(sum(amount_usd), 2)::DOUBLE AS volume_usd,
       count(*) AS transactions,
       round(sum(amount_usd) FILTER ({_BASE_LOAD_FILTER}), 2)::DOUBLE AS base_volume_usd,
       count(*) FILTER ({_BASE_LOAD_FILTER}) AS base_transactions
FROM {BUYS} WHERE day {WINDOW} GROUP BY ALL
"""

EARLY_SPEND_INCREMENTAL = f"""
SELECT month, site, product_id, accounts, {rounded_quotient_sql("spend", "accounts")} AS avg_spend_usd,
       base_accounts, {rounded_quotient_sql("base_spend", "base_accounts")} AS base_avg_spend_usd
FROM (
    SELECT a.month, a.site, a.product_id,
           count(DISTINCT [a.account_id]) AS accounts, coalesce(sum(amount_usd), 0) AS spend,
           count(DISTINCT [a.account_id]) FILTER (a.in_base) AS base_accounts,
           coalesce(sum(amount_usd) FILTER (a.in_base AND b.in_base), 0) AS base_spend
    FROM (SELECT *, {_BASE_LOAD_FILTER} AS in_base FROM {ISSUES}) a
    LEFT JOIN (SELECT *, {_BASE_LOAD_FILTER} AS in_base FROM {BUYS}) b
      ON b.account_id = a.account_id AND b.day - a.day BETWEEN 0 AND 30
    WHERE a.day {WINDOW} GROUP BY ALL
)
"""

_KNOWN_AT_CLOSE = "t.day <= last_day(m.first_day) AND coalesce(t.loaded_at::DATE <= last_day(m.first_day), true)"

ACCOUNT_MONTH_SNAPSHOTS = f"""
SELECT m.month, m.account_id, m.site, m.product_id, count(*) FILTER (t.month = m.month) AS transactions,
       coalesce(sum(amount_usd) FILTER (t.month = m.month), 0)::DOUBLE AS volume_usd,
       coalesce(sum(amount_usd), 0)::DOUBLE AS lifetime_usd,
       min(last_day(m.first_day) - t.day)::INT AS days_since_last
FROM (
    SELECT m.*, account_id, site, product_id FROM {MONTHS} m JOIN {ISSUES} t ON {_KNOWN_AT_CLOSE}
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY m.month, account_id
        ORDER BY loaded_at DESC NULLS LAST, created_at DESC, product_id DESC NULLS LAST, site DESC NULLS LAST
    ) = 1
) m
LEFT JOIN {BUYS} t ON t.account_id = m.account_id AND {_KNOWN_AT_CLOSE}
GROUP BY ALL
"""
