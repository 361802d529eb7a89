"""DuckDB reference queries for the output of the publishing jobs on the default run date.

The SQL for the marts and the report is in `cardscope.plans.sql`, alongside their plans.
"""

from cardscope.incremental.sql import CURRENT_OPERATIONS
from cardscope.operators.sql import BUYS, ISSUES, OFFERS, WINDOW, for_window
from cardscope.plans.sql import (
    ADOPTION_RATE,
    EARLY_SPEND,
    FIRST_VS_REPEAT,
    MONTHLY_ISSUANCE,
    MONTHLY_VOLUME,
)
from cardscope.sources.sql import EXACT_EXPORT_LINES
from cardscope.streaming.sql import STREAM_PROPOSAL_INGEST

DASHBOARD_REFRESH = f"""
SELECT mart, DATE '2023-03-01' AS window_start, DATE '2024-02-29' AS window_end, row_count,
       NULL::VARCHAR AS error
FROM (
    SELECT 'first_vs_repeat' AS mart, count(*) AS row_count FROM ({FIRST_VS_REPEAT})
    UNION ALL SELECT 'monthly_issuance', count(*) FROM ({MONTHLY_ISSUANCE})
    UNION ALL SELECT 'monthly_volume', count(*) FROM ({MONTHLY_VOLUME})
    UNION ALL SELECT 'early_spend', count(*) FROM ({EARLY_SPEND})
    UNION ALL SELECT 'adoption_rate', count(*) FROM ({ADOPTION_RATE})
)
"""


def _published_totals_sql(run_date: str, first_month: str, last_month: str) -> str:
    as_of_filter = f"(loaded_at IS NULL OR loaded_at < '{run_date}')"
    return f"""(
    SELECT mart, month, count(*) AS total FROM (
        SELECT 'first_vs_repeat' AS mart, month FROM {OFFERS} WHERE {as_of_filter}
        UNION ALL SELECT 'monthly_issuance', month FROM {ISSUES} WHERE {as_of_filter}
        UNION ALL SELECT 'monthly_volume', month FROM {BUYS} WHERE {as_of_filter}
        UNION ALL SELECT 'early_spend', month FROM {ISSUES} WHERE {as_of_filter}
                  GROUP BY month, account_id, site, product_id
        UNION ALL SELECT 'adoption_rate', min(month) FROM {OFFERS}
                  WHERE {as_of_filter} AND day >= '2020-01-01' GROUP BY customer_id, site
    )
    WHERE month BETWEEN '{first_month}' AND '{last_month}' GROUP BY ALL
    )"""


REFRESH_NEXT_MONTH = f"""
SELECT mart, month, coalesce(earlier.total, 0) AS total_before, coalesce(later.total, 0) AS total_after
FROM (
    SELECT strftime(first_day, '%Y-%m') AS month,
           unnest(['first_vs_repeat', 'monthly_issuance', 'monthly_volume', 'early_spend',
                   'adoption_rate']) AS mart
    FROM generate_series(DATE '2023-03-01', DATE '2024-03-01', INTERVAL 1 MONTH) AS t(first_day)
)
LEFT JOIN {_published_totals_sql("2024-03-15", "2023-03", "2024-02")} earlier USING (mart, month)
LEFT JOIN {_published_totals_sql("2024-04-15", "2023-04", "2024-03")} later USING (mart, month)
"""

APPROVED_PURCHASES = f"""
SELECT month, account_id, site, card_type, amount_usd::DOUBLE AS amount_usd, op_at
FROM {BUYS} WHERE day {WINDOW}
"""

_ALL_MARTS = f"""
SELECT mart, month, site, product_id, product_name, card_type, proposals, first_proposals, repeat_proposals,
       issued, transactions, volume_usd, accounts, avg_spend_usd, new_customers, adoption_pct
FROM (
    SELECT 'first_vs_repeat' AS mart, * FROM ({FIRST_VS_REPEAT})
    UNION ALL BY NAME SELECT 'monthly_issuance' AS mart, * FROM ({MONTHLY_ISSUANCE})
    UNION ALL BY NAME SELECT 'monthly_volume' AS mart, * FROM ({MONTHLY_VOLUME})
    UNION ALL BY NAME SELECT 'early_spend' AS mart, * FROM ({EARLY_SPEND})
    UNION ALL BY NAME SELECT 'adoption_rate' AS mart, * FROM ({ADOPTION_RATE})
)
"""

MARTS_ROLLING_INCREMENTAL = f"""
SELECT DATE '2024-03-15' AS run_date, * FROM (
    WITH proposals AS (FROM main.proposals WHERE loaded_at < '2024-03-15'),
         accounts AS (FROM main.accounts WHERE loaded_at < '2024-03-15'),
         purchases AS (FROM main.purchases WHERE loaded_at < '2024-03-15')
    {_ALL_MARTS}
)
UNION ALL
SELECT DATE '2024-04-15', * FROM ({for_window(_ALL_MARTS, "2023-04-01", "2024-03-31")})
"""

MARTS_FROM_ALL_FEEDS = f"""
WITH proposals AS MATERIALIZED (
    FROM main.proposals UNION ALL BY NAME FROM ({STREAM_PROPOSAL_INGEST}) WHERE reject_reason IS NULL
), purchases AS MATERIALIZED (
    FROM main.purchases UNION ALL BY NAME FROM ({EXACT_EXPORT_LINES}) WHERE reject_reason IS NULL
    UNION ALL BY NAME FROM {CURRENT_OPERATIONS}
)
{_ALL_MARTS}
"""

EXPIRED_PROSPECT_ERASURE = f"""
SELECT month, site, count(e.customer_id) AS erased_rows, count(*) - count(e.customer_id) AS kept_rows,
       count(DISTINCT e.customer_id) AS erased_customers
FROM {OFFERS} o LEFT JOIN (
    SELECT customer_id FROM proposals GROUP BY customer_id HAVING max(created_at) < '2022-03-15'
    EXCEPT SELECT customer_id FROM account_holders
) e ON e.customer_id = o.customer_id
GROUP BY month, site
"""
