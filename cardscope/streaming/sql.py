"""DuckDB SQL batch queries that compute the expected final output of each streaming job."""

from cardscope.incremental.sql import CURRENT_OPERATIONS
from cardscope.operators.sql import BUYS, ISSUES, ON_SITES, WINDOW
from cardscope.plans.sql import ADOPTION_RATE, FIRST_VS_REPEAT

STREAM_PROPOSAL_INGEST = r"""
WITH objects AS (
    SELECT DISTINCT message_id,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM proposal_feed
), members AS (
    SELECT message_id, body, body ->> 'customer_id' AS customer, body ->> 'site' AS site,
           body ->> 'product_id' AS product, body ->> 'created_at' AS created
    FROM objects
), timed AS (
    SELECT *, try_cast(created[:19] AS TIMESTAMP) AS local_time,
           coalesce(try_cast(created[21:22] AS INT) * 60 + try_cast(created[24:25] AS INT), 0) AS minutes
    FROM members
), checked AS (
    SELECT *, CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN NOT regexp_full_match(customer, '-?\d{1,18}') THEN 'customer_id'
        WHEN NOT regexp_full_match(product, '-?\d{1,18}') THEN 'product_id'
        WHEN NOT regexp_full_match(created, '.{19}(Z|[+-]\d\d:[0-5]\d)?') OR minutes > 18 * 60
             OR strftime(local_time, '%Y-%m-%dT%H:%M:%S') IS DISTINCT FROM created[:19]
             OR created < '0001' THEN 'created_at'
    END AS reject_reason
    FROM timed
)
SELECT message_id, reject_reason, try_cast(customer AS BIGINT) AS customer_id, site,
       try_cast(product AS BIGINT) AS product_id,
       local_time + to_minutes(CASE WHEN created[20] = '-' THEN minutes ELSE -minutes END) AS created_at
FROM checked WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT message_id, reject_reason FROM checked WHERE reject_reason IS NOT NULL
"""

STREAM_PURCHASE_DEDUP = """
SELECT account_id, site, card_type, op_type, status, amount_usd::DOUBLE AS amount_usd, op_at
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM purchases)
"""

STREAM_PURCHASE_BURSTS = """
WITH marked AS (
    SELECT *, op_at > lag(op_at) OVER in_order + INTERVAL 10 MINUTE AS after_gap
    FROM purchases WHERE op_type = 'purchase' AND account_id IS NOT NULL AND op_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY account_id ORDER BY op_at)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY account_id ORDER BY op_at) AS burst
    FROM marked
)
SELECT account_id, min(op_at) AS started_at, max(op_at) AS ended_at, count(*) AS attempts,
       count(*) FILTER (status = 'approved') AS approved,
       coalesce(sum(amount_usd) FILTER (status = 'approved'), 0)::DOUBLE AS approved_usd
FROM numbered GROUP BY account_id, burst HAVING count(*) >= 3
"""

STREAM_MONTHLY_VOLUME = f"""
SELECT month, site, card_type, round(sum(amount_usd), 2)::DOUBLE AS volume_usd,
       count(*) AS transactions, max(op_at) AS last_op_at
FROM {BUYS} WHERE day >= '2023-03-01' GROUP BY ALL
"""

STREAM_APPROVAL_WINDOWS = f"""
SELECT site, date_trunc('hour', op_at) - to_hours(hour(op_at) % 6 + back) AS window_start,
       count(*) AS attempts, count(*) FILTER (status = 'approved') AS approved,
       attempts >= 10 AND approved < attempts / 2 AS alert
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM purchases)
WHERE op_type = 'purchase' AND {ON_SITES} AND op_at::DATE {WINDOW}
GROUP BY site, window_start
"""

STREAM_FIRST_VS_REPEAT = f"SELECT * EXCLUDE (product_name) FROM ({FIRST_VS_REPEAT})"

STREAM_ADOPTION_RATE = f"SELECT * FROM ({ADOPTION_RATE}) WHERE {ON_SITES}"

STREAM_EARLY_SPEND = f"""
SELECT a.account_id, a.day AS issue_date, count(op_at) AS transactions,
       coalesce(sum(amount_usd), 0)::DOUBLE AS spend_usd, min(op_at) AS first_op_at
FROM (SELECT DISTINCT account_id, day FROM {ISSUES} WHERE account_id IS NOT NULL AND day {WINDOW}) a
LEFT JOIN {BUYS} b ON b.account_id = a.account_id AND b.day - a.day BETWEEN 0 AND 30
GROUP BY ALL
"""

STREAM_VOLUME_FROM_CHANGES = f"""
SELECT strftime(op_at, '%Y-%m') AS month, site, card_type,
       round(sum(amount_usd), 2)::DOUBLE AS volume_usd, count(*) AS transactions
FROM {CURRENT_OPERATIONS}
WHERE op_type = 'purchase' AND status = 'approved' AND op_at::DATE {WINDOW} GROUP BY ALL
"""
