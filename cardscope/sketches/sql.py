"""Exact DuckDB reference queries for validating the sketches at the default run date."""

from cardscope.operators.sql import BUYS, MONTHS, OFFERS, ON_SITES, WINDOW

HEAVY_ACCOUNTS = f"""
SELECT site, account_id, count(*) AS transactions,
       sum(count(*)) OVER (PARTITION BY site)::BIGINT AS site_transactions
FROM {BUYS} WHERE day {WINDOW} AND {ON_SITES} AND account_id IS NOT NULL
GROUP BY site, account_id QUALIFY transactions * 200 >= site_transactions
"""

EXACT_ACTIVE_ACCOUNTS = f"""
SELECT coalesce(month, 'all'), coalesce(site, 'all'), coalesce(card_type, 'all'),
       count(*), count(DISTINCT account_id)
FROM {BUYS} WHERE day {WINDOW} AND {ON_SITES}
GROUP BY CUBE (month, site, card_type)
HAVING count(*) > 0 AND (grouping(card_type) = 1 OR card_type IN ('contactless', 'virtual'))
"""

EXACT_CUSTOMER_REACH = f"""
SELECT r.site, month_from, month_to, count(day), count(DISTINCT customer_id)
FROM (
    SELECT a.month AS month_from, b.month AS month_to, unnest(['MLA', 'MLB', 'MLM', 'all']) AS site
    FROM {MONTHS} a JOIN {MONTHS} b ON a.month <= b.month
) r
LEFT JOIN (
    SELECT customer_id, day, month, unnest([site, 'all']) AS site FROM {OFFERS} WHERE {ON_SITES}
) o ON o.site = r.site AND o.month BETWEEN month_from AND month_to
GROUP BY ALL
"""
