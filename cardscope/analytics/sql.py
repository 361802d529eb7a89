"""DuckDB reference queries giving the expected result of each analysis for the default run date."""

from cardscope.operators.sql import (
    BUYS,
    UNNEST_SITES,
    FIRST_SEEN,
    ISSUES,
    MONTHS,
    OFFERS,
    ON_SITES,
    ORIGINAL_ACCOUNTS,
    ROW_SPEND,
    WINDOW,
    rounded_quotient_sql,
)

_SITE_MONTHS = f"(SELECT *, {UNNEST_SITES} AS site FROM {MONTHS})"
_IDENTIFIED_PROPOSAL_FILTER = (
    "customer_id IS NOT NULL AND site IS NOT NULL AND created_at >= '2020-01-01'"
)

EARLY_SPEND_HORIZONS = f"""
SELECT a.month, a.site, a.product_id, horizon_days, count(DISTINCT [a.account_id]) AS accounts,
       count(DISTINCT b.account_id) AS buyers,
       {rounded_quotient_sql("coalesce(sum(amount_usd), 0)", "count(DISTINCT [a.account_id])")} AS avg_spend_usd
FROM (SELECT *, unnest([7, 30, 60, 90]) AS horizon_days FROM {ISSUES} WHERE day {WINDOW}) a
LEFT JOIN {BUYS} b ON b.account_id = a.account_id AND b.day - a.day BETWEEN 0 AND horizon_days
GROUP BY a.month, a.site, a.product_id, horizon_days
"""

POOLED_VS_UNWEIGHTED_SPEND = f"""
WITH spends AS (
    SELECT month, product_id, site, account_id, sum(spend)::DOUBLE AS spend
    FROM {ROW_SPEND} WHERE {ON_SITES} GROUP BY ALL
)
SELECT month, product_id, count(*) AS accounts,
       sum(spend / site_accounts) / count(DISTINCT site) AS unweighted_usd,
       avg(spend) AS pooled_usd, median(spend) AS median_usd
FROM (SELECT *, count(*) OVER (PARTITION BY month, product_id, site) AS site_accounts FROM spends)
GROUP BY month, product_id
"""

ACTIVATION_CURVE = f"""
WITH durations AS (
    SELECT product_id, DATE '2024-02-29' - day AS watched,
           (SELECT min(b.day) FROM {BUYS} b
            WHERE b.account_id = a.account_id AND b.day BETWEEN a.day AND DATE '2024-02-29'
           ) - day AS used_on
    FROM {ORIGINAL_ACCOUNTS} a WHERE day {WINDOW}
), days AS (
    SELECT product_id, day_number, count(*) FILTER (coalesce(used_on, watched) >= day_number) AS at_risk,
           count(*) FILTER (used_on = day_number) AS activated
    FROM (SELECT *, unnest(range(91))::INT AS day_number FROM durations) GROUP BY ALL
)
SELECT *, product(1 - activated / greatest(at_risk, 1))
              OVER (PARTITION BY product_id ORDER BY day_number) AS unused_share
FROM days
"""

COHORT_VINTAGE = f"""
WITH account_months AS (
    SELECT *, unnest(range(date_diff('month', day, DATE '2024-02-29') + 1))::INT AS months_on_book
    FROM {ORIGINAL_ACCOUNTS} WHERE day BETWEEN '2020-01-01' AND '2024-02-29'
), cells AS (
    SELECT a.month AS cohort_month, a.site, months_on_book, count(DISTINCT a.account_id) AS accounts,
           count(DISTINCT b.account_id) AS active_accounts, coalesce(sum(amount_usd), 0) AS volume
    FROM account_months a
    LEFT JOIN {BUYS} b
      ON b.account_id = a.account_id AND b.month = strftime(a.day + to_months(months_on_book), '%Y-%m')
    GROUP BY ALL
)
SELECT * EXCLUDE (volume), volume::DOUBLE AS volume_usd,
       sum(volume) OVER (PARTITION BY cohort_month, site ORDER BY months_on_book)::DOUBLE / accounts
           AS cumulative_usd_per_account
FROM cells
"""

# Conversion and activation flags for each non-null (customer_id, site) first proposed in the window.
PROSPECT_OUTCOMES = f"""(
    SELECT p.customer_id, p.site, p.first_at,
           count(a.account_id) > 0 AS converted, count(b.account_id) > 0 AS activated
    FROM ({FIRST_SEEN}) p
    LEFT JOIN account_holders h ON h.customer_id = p.customer_id AND h.holder_role = 'primary'
    LEFT JOIN {ISSUES} a
      ON a.account_id = h.account_id AND a.site = p.site AND a.day - p.first_at::DATE BETWEEN 0 AND 30
    LEFT JOIN (SELECT DISTINCT account_id, day FROM {BUYS}) b
      ON b.account_id = a.account_id AND b.day - a.day BETWEEN 0 AND 30
    WHERE p.customer_id IS NOT NULL AND p.site IS NOT NULL AND p.first_month {WINDOW}
    GROUP BY ALL
)"""

CONVERSION_FUNNEL = f"""
SELECT strftime(first_at, '%Y-%m') AS month, site, count(*) AS prospects,
       count(*) FILTER (o.converted) AS converted, count(*) FILTER (o.activated) AS activated,
       100 * count(*) FILTER (o.converted) / count(*) AS conversion_pct
FROM {PROSPECT_OUTCOMES} o GROUP BY month, site
"""

ISSUANCE_ATTRIBUTION = f"""
WITH owned AS (
    SELECT *, (SELECT min(customer_id) FROM account_holders h
               WHERE h.account_id = a.account_id AND holder_role = 'primary') AS customer_id
    FROM {ORIGINAL_ACCOUNTS} a WHERE day {WINDOW}
)
SELECT a.account_id, a.customer_id,
       count(p.created_at) OVER (PARTITION BY a.account_id) AS proposals_before,
       p.created_at AS proposal_at, p.product_id AS proposal_product_id,
       (a.day - p.created_at::DATE)::INT AS days_to_issue
FROM owned a
LEFT JOIN (SELECT DISTINCT * EXCLUDE (loaded_at) FROM proposals WHERE {_IDENTIFIED_PROPOSAL_FILTER}) p
  ON p.customer_id = a.customer_id AND p.site = a.site AND p.created_at <= a.created_at
QUALIFY row_number() OVER (
    PARTITION BY a.account_id ORDER BY p.created_at DESC, p.product_id NULLS LAST
) = 1
"""

REPEAT_PROPOSAL_TRANSITIONS = f"""
SELECT site, from_product_id, product_id AS to_product_id, count(*) AS transitions,
       count(DISTINCT customer_id) AS customers, median(gap) AS median_gap_days
FROM (
    SELECT *, lag(product_id) OVER in_order AS from_product_id, day - lag(day) OVER in_order AS gap
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM {OFFERS} WHERE {_IDENTIFIED_PROPOSAL_FILTER})
    WINDOW in_order AS (PARTITION BY customer_id, site ORDER BY created_at, product_id NULLS FIRST)
)
WHERE day {WINDOW} AND gap IS NOT NULL GROUP BY ALL
"""

PROPOSAL_COOLDOWN = f"""
WITH RECURSIVE offers AS MATERIALIZED (SELECT * FROM {OFFERS} WHERE {_IDENTIFIED_PROPOSAL_FILTER}),
kept_days AS (
    SELECT customer_id, site, min(day) AS day FROM offers GROUP BY ALL
    UNION ALL
    SELECT k.customer_id, k.site, min(o.day) FROM kept_days k
    JOIN offers o ON o.customer_id = k.customer_id AND o.site = k.site AND o.day >= k.day + 90
    GROUP BY ALL
)
SELECT month, site, coalesce(k.n, 0) AS kept, made.n - coalesce(k.n, 0) AS suppressed
FROM (SELECT month, site, count(*) AS n FROM offers WHERE day {WINDOW} GROUP BY ALL) made
LEFT JOIN (SELECT strftime(day, '%Y-%m') AS month, site, count(*) AS n FROM kept_days GROUP BY ALL) k
USING (month, site)
"""

ACCOUNT_ACTIVITY_FLOWS = f"""
WITH seen AS (
    SELECT g.month, g.site, b.account_id, bool_or(b.month = g.month) AS is_active,
           bool_or(b.month = strftime(g.first_day - 1, '%Y-%m')) AS last_month,
           bool_or(b.month < g.month) AS ever
    FROM {_SITE_MONTHS} g
    LEFT JOIN (SELECT DISTINCT site, account_id, month FROM {BUYS} WHERE account_id IS NOT NULL) b
      ON b.site = g.site
    GROUP BY ALL
)
SELECT month, site, count(*) FILTER (is_active) AS active,
       count(*) FILTER (is_active AND NOT ever) AS first_time,
       count(*) FILTER (is_active AND last_month) AS retained,
       count(*) FILTER (is_active AND ever AND NOT last_month) AS reactivated,
       count(*) FILTER (last_month AND NOT is_active) AS lapsed
FROM seen GROUP BY ALL
"""

ROLLING_30_DAY_ACTIVITY = f"""
SELECT site, end_date, count(op_at) AS transactions, count(DISTINCT account_id) AS active_accounts,
       coalesce(sum(amount_usd), 0)::DOUBLE AS volume_usd
FROM (
    SELECT d::DATE AS end_date, {UNNEST_SITES} AS site
    FROM generate_series(DATE '2023-03-01', DATE '2024-02-29', INTERVAL 1 DAY) AS t(d)
)
LEFT JOIN (SELECT *, day + unnest(range(30))::INT AS end_date FROM {BUYS}) USING (site, end_date)
GROUP BY ALL
"""

ACCOUNT_USAGE_PROFILE = f"""
WITH bought AS (SELECT * FROM {BUYS} WHERE day {WINDOW}),
streaks AS (
    SELECT account_id, count(DISTINCT month) AS months
    FROM (
        SELECT *, year(day) * 12 + month(day)
                  - dense_rank() OVER (PARTITION BY account_id ORDER BY month) AS streak
        FROM bought
    )
    GROUP BY account_id, streak
)
SELECT a.account_id, count(op_at) AS transactions,
       count(*) FILTER (card_type = 'virtual') AS virtual_transactions,
       coalesce(sum(amount_usd), 0)::DOUBLE AS volume_usd, count(DISTINCT month)::INT AS active_months,
       (SELECT coalesce(max(months), 0) FROM streaks s WHERE s.account_id = a.account_id)::INT
           AS longest_streak,
       median(amount_usd::DOUBLE) AS median_ticket_usd,
       (DATE '2024-02-29' - max(day))::INT AS days_since_last
FROM (
    SELECT DISTINCT account_id FROM accounts WHERE account_id IS NOT NULL AND created_at < '2024-03-01'
) a
LEFT JOIN bought b ON b.account_id = a.account_id
GROUP BY a.account_id
"""

VOLUME_BY_PRODUCT = f"""
SELECT b.month, b.site, a.product_id, count(*) AS transactions,
       count(DISTINCT b.account_id) AS active_accounts, round(sum(amount_usd), 2)::DOUBLE AS volume_usd
FROM {BUYS} b LEFT JOIN {ORIGINAL_ACCOUNTS} a ON a.account_id = b.account_id
WHERE b.day {WINDOW} GROUP BY ALL
"""

VOLUME_SUBTOTALS = f"""
SELECT grouping(month, site, card_type)::INT AS total_level, month, site, card_type,
       count(*) AS transactions, count(DISTINCT account_id) AS active_accounts,
       round(sum(amount_usd), 2)::DOUBLE AS volume_usd
FROM {BUYS} WHERE day {WINDOW} GROUP BY CUBE (month, site, card_type) HAVING count(*) > 0
"""

APPROVAL_AND_REFUND_RATES = f"""
SELECT month, site, card_type, attempts, approved, 100 * approved / nullif(attempts, 0) AS approval_pct,
       refunds, gross::DOUBLE AS gross_usd, refunded::DOUBLE AS refund_usd,
       (gross - refunded)::DOUBLE AS net_usd
FROM (
    SELECT strftime(op_at, '%Y-%m') AS month, site, card_type,
           count(*) FILTER (op_type = 'purchase') AS attempts,
           count(*) FILTER (done = 'purchase') AS approved, count(*) FILTER (done = 'refund') AS refunds,
           coalesce(sum(amount_usd) FILTER (done = 'purchase'), 0) AS gross,
           coalesce(sum(abs(amount_usd)) FILTER (done = 'refund'), 0) AS refunded
    FROM (SELECT *, CASE WHEN status = 'approved' THEN op_type END AS done FROM purchases)
    WHERE op_type IN ('purchase', 'refund') AND op_at::DATE {WINDOW} GROUP BY ALL
)
"""

VOLUME_BRIDGE = f"""
WITH cells AS (
    SELECT site, month, count(DISTINCT account_id) AS accounts, count(account_id) AS n, count(*) AS all_n,
           sum(amount_usd) FILTER (account_id IS NOT NULL) AS volume,
           sum(amount_usd) FILTER (account_id IS NULL) AS loose
    FROM {BUYS} GROUP BY site, month
), steps AS (
    SELECT g.month, g.site, coalesce(b.accounts, 0) AS active_accounts, coalesce(b.all_n, 0) AS transactions,
           coalesce(a.loose, 0) AS old_loose, coalesce(b.loose, 0) AS new_loose,
           coalesce(a.volume, 0) AS step_0, coalesce(b.volume, 0) AS step_3,
           coalesce(({rounded_quotient_sql("step_0 * b.accounts", "a.accounts")})::DECIMAL(30, 2), step_3) AS step_1,
           coalesce(({rounded_quotient_sql("step_0 * b.n", "a.n")})::DECIMAL(30, 2), step_3) AS step_2
    FROM {_SITE_MONTHS} g
    LEFT JOIN cells a ON a.site = g.site AND a.month = strftime(g.first_day - 1, '%Y-%m')
    LEFT JOIN cells b ON b.site = g.site AND b.month = g.month
)
SELECT month, site, active_accounts, transactions, (step_3 + new_loose)::DOUBLE AS volume_usd,
       (step_3 + new_loose - step_0 - old_loose)::DOUBLE AS change_usd,
       (step_1 - step_0)::DOUBLE AS accounts_effect_usd,
       (step_2 - step_1)::DOUBLE AS frequency_effect_usd, (step_3 - step_2)::DOUBLE AS ticket_effect_usd,
       (new_loose - old_loose)::DOUBLE AS unattributed_effect_usd
FROM steps
"""

REFUND_MATCHES = f"""
SELECT account_id, amount::DOUBLE AS amount_usd, op_at AS refunded_at, refunds, purchased_at,
       (op_at::DATE - purchased_at::DATE)::INT AS days_to_refund,
       CASE WHEN account_id IS NULL THEN 'no_account' WHEN amount IS NULL THEN 'no_amount'
            WHEN purchased_at IS NULL THEN 'no_purchase' END AS unmatched_reason
FROM (
    SELECT account_id, abs(amount_usd) AS amount, op_at, count(*) AS refunds FROM purchases
    WHERE op_type = 'refund' AND status = 'approved' AND op_at::DATE {WINDOW} GROUP BY ALL
) r, LATERAL (
    SELECT max(b.op_at) AS purchased_at FROM {BUYS} b
    WHERE b.account_id = r.account_id AND b.amount_usd = r.amount AND b.op_at <= r.op_at
)
"""

DOUBLE_CHARGE_IMPACT = f"""
SELECT month, count(*) AS transactions, coalesce(sum(amount_usd), 0)::DOUBLE AS volume_usd,
       count(*) FILTER (pause = 0) AS copies,
       coalesce(sum(amount_usd) FILTER (pause = 0), 0)::DOUBLE AS copies_usd,
       count(*) FILTER (is_known AND pause > 0 AND pause <= 600) AS doubles,
       coalesce(sum(amount_usd) FILTER (is_known AND pause > 0 AND pause <= 600), 0)::DOUBLE AS doubles_usd
FROM (
    SELECT *, epoch(op_at - lag(op_at) OVER (PARTITION BY account_id, amount_usd ORDER BY op_at)) AS pause,
           account_id IS NOT NULL AND amount_usd IS NOT NULL AS is_known
    FROM {BUYS}
)
WHERE day {WINDOW} GROUP BY month
"""

TOP_SPENDERS = f"""
WITH spends AS (
    SELECT *, sum(volume) OVER (PARTITION BY month, site) AS whole
    FROM (
        SELECT month, site, account_id, count(*) AS transactions, coalesce(sum(amount_usd), 0) AS volume
        FROM {BUYS} WHERE day {WINDOW} AND {ON_SITES} GROUP BY ALL
    )
)
SELECT month, site,
       row_number() OVER (PARTITION BY month, site ORDER BY volume DESC, account_id)::INT AS position,
       account_id, transactions, volume::DOUBLE AS volume_usd,
       CASE WHEN whole > 0 THEN 100 * volume::DOUBLE / whole::DOUBLE END AS share_pct
FROM spends WHERE account_id IS NOT NULL QUALIFY position <= 10
"""

SPEND_CONCENTRATION = f"""
WITH ranked AS (
    SELECT *, 1 + 10 * (row_number() OVER (PARTITION BY site ORDER BY spend DESC, account_id) - 1)
                  // count(*) OVER (PARTITION BY site) AS tenth
    FROM (
        SELECT site, account_id, sum(amount_usd) AS spend FROM {BUYS}
        WHERE day {WINDOW} AND {ON_SITES} AND account_id IS NOT NULL GROUP BY ALL HAVING spend > 0
    )
)
SELECT site, tenth::INT AS decile, count(*) AS accounts, sum(spend)::DOUBLE AS volume_usd,
       min(spend)::DOUBLE AS min_spend_usd,
       100 * sum(sum(spend)) OVER (PARTITION BY site ORDER BY tenth)::DOUBLE
           / sum(sum(spend)) OVER (PARTITION BY site)::DOUBLE AS cumulative_share_pct
FROM ranked GROUP BY site, tenth
"""


def _site_totals_sql(start_date: str, end_date: str) -> dict[str, str]:
    """Build correlated subqueries for the totals of `g.site` between two dates, inclusive."""
    where = f"t WHERE t.site = g.site AND t.day BETWEEN {start_date} AND {end_date}"
    return {
        "proposals": f"(SELECT count(*) FROM {OFFERS} {where})",
        "issued": f"(SELECT count(*) FROM {ISSUES} {where})",
        "transactions": f"(SELECT count(*) FROM {BUYS} {where})",
        "volume": f"(SELECT coalesce(sum(amount_usd), 0)::DOUBLE FROM {BUYS} {where})",
    }


def _lagged_month_totals_sql(lag_months: int) -> dict[str, str]:
    first_day = f"(g.first_day - INTERVAL {lag_months} MONTH)"
    return _site_totals_sql(first_day, f"last_day({first_day})")


_CURRENT_MONTH_TOTALS = _lagged_month_totals_sql(0)

SITE_SCORECARD = f"""
SELECT * EXCLUDE (last_month, last_year),
       CASE WHEN last_month > 0 THEN volume_usd / last_month END AS volume_vs_last_month,
       CASE WHEN last_year > 0 THEN volume_usd / last_year END AS volume_vs_last_year
FROM (
    SELECT month, site, {_CURRENT_MONTH_TOTALS["proposals"]} AS proposals, {_CURRENT_MONTH_TOTALS["issued"]} AS issued,
           {_site_totals_sql("DATE '2020-01-01'", "last_day(g.first_day)")["issued"]} AS issued_to_date,
           {_CURRENT_MONTH_TOTALS["transactions"]} AS transactions, {_CURRENT_MONTH_TOTALS["volume"]} AS volume_usd,
           {_lagged_month_totals_sql(1)["volume"]} AS last_month, {_lagged_month_totals_sql(12)["volume"]} AS last_year
    FROM {_SITE_MONTHS} g
)
"""

_WINDOW_TOTALS = _site_totals_sql("g.window_start", "g.window_end")

TRAILING_MONTHS_BACKFILL = f"""
SELECT *, {_WINDOW_TOTALS["proposals"]} AS proposals, {_WINDOW_TOTALS["issued"]} AS issued,
       {_WINDOW_TOTALS["transactions"]} AS transactions, {_WINDOW_TOTALS["volume"]} AS volume_usd
FROM (
    SELECT m::DATE + 14 AS as_of, {UNNEST_SITES} AS site,
           (m - INTERVAL 12 MONTH)::DATE AS window_start, m::DATE - 1 AS window_end
    FROM generate_series(DATE '2023-01-01', DATE '2024-06-01', INTERVAL 1 MONTH) AS t(m)
) g
"""

# Connected components: propagate the minimum customer ID one hop per iteration until labels converge.
LINKED_CUSTOMER_GROUPS = f"""
WITH RECURSIVE holdings AS MATERIALIZED (
    SELECT DISTINCT account_id, customer_id FROM account_holders
    WHERE account_id IS NOT NULL AND customer_id IS NOT NULL
), labels(customer_id, group_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM holdings
    UNION ALL
    SELECT other.customer_id, min(offered.group_id)
    FROM (
        SELECT account_id, min(group_id) AS group_id
        FROM labels JOIN holdings USING (customer_id) GROUP BY account_id
    ) offered
    JOIN holdings other USING (account_id)
    JOIN recurring.labels known ON known.customer_id = other.customer_id
    WHERE offered.group_id < known.group_id
    GROUP BY other.customer_id
), totals AS (
    SELECT group_id, count(DISTINCT account_id) AS group_accounts,
           coalesce(sum(amount_usd), 0)::DOUBLE AS group_volume_usd
    FROM (SELECT DISTINCT group_id, account_id FROM labels JOIN holdings USING (customer_id))
    LEFT JOIN (SELECT * FROM {BUYS} WHERE day {WINDOW}) USING (account_id)
    GROUP BY group_id
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_customers,
       group_accounts, group_volume_usd
FROM labels JOIN totals USING (group_id)
"""
