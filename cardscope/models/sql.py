"""DuckDB SQL for the deterministic parts of the model outputs at the default run date."""

from cardscope.analytics.sql import PROSPECT_OUTCOMES
from cardscope.operators.sql import (
    BUYS,
    UNNEST_SITES,
    MONTHS,
    ON_SITES,
    ORIGINAL_ACCOUNTS,
    WINDOW,
)

ACTIVITY_PROJECTION = f"""
WITH RECURSIVE account_months AS MATERIALIZED (
    SELECT *, lead(state) OVER (PARTITION BY account_id ORDER BY month) AS next_state
    FROM (
        SELECT a.account_id, a.site, m.month,
               CASE WHEN count(op_at) = 0 THEN 'idle' WHEN count(op_at) <= 4 THEN 'light'
                    ELSE 'heavy' END AS state
        FROM (SELECT * FROM {ORIGINAL_ACCOUNTS} WHERE {ON_SITES}) a
        JOIN {MONTHS} m ON m.month >= a.month
        LEFT JOIN {BUYS} b ON b.account_id = a.account_id AND b.month = m.month
        GROUP BY ALL
    )
), chances AS MATERIALIZED (
    SELECT site, state, next_state, count(*) / sum(count(*)) OVER (PARTITION BY site, state) AS chance
    FROM account_months WHERE next_state IS NOT NULL GROUP BY site, state, next_state
), shares AS (
    SELECT site, 0 AS months_ahead, state, count(*) / sum(count(*)) OVER (PARTITION BY site) AS share
    FROM account_months WHERE month = '2024-02' GROUP BY site, state
    UNION ALL
    SELECT site, months_ahead + 1, coalesce(next_state, state), sum(share * coalesce(chance, 1))
    FROM shares LEFT JOIN chances USING (site, state) WHERE months_ahead < 12 GROUP BY ALL
)
SELECT site, months_ahead, state, coalesce(share, 0) AS share
FROM (SELECT DISTINCT site, months_ahead, unnest(['idle', 'light', 'heavy']) AS state FROM shares)
LEFT JOIN shares USING (site, months_ahead, state)
"""

USAGE_FEATURES = f"""
SELECT account_id, ln(count(*)) AS log_count,
       ln(1 + greatest(sum(amount_usd), 0)::DOUBLE / count(*)) AS log_ticket,
       count(*) FILTER (card_type = 'virtual') / count(*) AS virtual_share
FROM {BUYS} WHERE day {WINDOW} AND account_id IS NOT NULL GROUP BY account_id
"""

FIRST_WEEK_AND_ACTUAL_SPEND = f"""
SELECT a.account_id, coalesce(sum(amount_usd) FILTER (b.day - a.day <= 7), 0)::DOUBLE AS first_week_usd,
       coalesce(sum(amount_usd), 0)::DOUBLE AS actual_usd
FROM {ORIGINAL_ACCOUNTS} a
LEFT JOIN {BUYS} b ON b.account_id = a.account_id AND b.day - a.day BETWEEN 0 AND 30
WHERE a.day BETWEEN '2023-12-01' AND '2024-02-29' GROUP BY a.account_id
"""

DORMANCY_OUTCOMES = f"""
SELECT account_id, NOT bool_or(day BETWEEN '2024-03-01' AND '2024-05-31') AS went_dormant
FROM {BUYS} WHERE account_id IS NOT NULL
GROUP BY account_id HAVING bool_or(day BETWEEN '2023-12-01' AND '2024-02-29')
"""

CONVERSION_OUTCOMES = f"""
SELECT customer_id, site, converted FROM {PROSPECT_OUTCOMES} WHERE first_at >= '2023-12-01'
"""

ACTUAL_DAILY_TRANSACTIONS = f"""
SELECT g.site, op_date, count(op_at) AS actual
FROM (SELECT DATE '2024-03-01' + d::INT AS op_date, {UNNEST_SITES} AS site FROM range(28) AS t(d)) g
LEFT JOIN {BUYS} b ON b.site = g.site AND b.day = op_date GROUP BY ALL
"""
