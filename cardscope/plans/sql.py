"""DuckDB reference SQL for the marts and report queries at the default run date."""

from cardscope.operators.sql import (
    BUYS,
    COHORT_SIZES,
    UNNEST_SITES,
    FIRST_MONTH_TAGS,
    ISSUES,
    MONTHS,
    ON_SITES,
    PRODUCT_NAME,
    ROW_SPEND,
    WINDOW,
    rounded_quotient_sql,
)

FIRST_VS_REPEAT = f"""
SELECT strftime(created_at, '%Y-%m') AS month, site, product_id, {PRODUCT_NAME} AS product_name,
       count(*) AS proposals, count(*) FILTER (is_first) AS first_proposals,
       count(*) FILTER (NOT is_first) AS repeat_proposals
FROM ({FIRST_MONTH_TAGS}) GROUP BY ALL
"""

MONTHLY_ISSUANCE = f"""
SELECT month, site, product_id, {PRODUCT_NAME} AS product_name, count(*) AS issued
FROM {ISSUES} WHERE day {WINDOW} GROUP BY ALL
"""

MONTHLY_VOLUME = f"""
SELECT month, site, card_type, round(sum(amount_usd), 2)::DOUBLE AS volume_usd,
       count(*) AS transactions
FROM {BUYS} WHERE day {WINDOW} GROUP BY ALL
"""

EARLY_SPEND = f"""
SELECT month, site, product_id, {PRODUCT_NAME} AS product_name, accounts,
       {rounded_quotient_sql("spend", "accounts")} AS avg_spend_usd
FROM (
    SELECT month, site, product_id, count(DISTINCT [account_id]) AS accounts, sum(spend) AS spend
    FROM {ROW_SPEND} GROUP BY ALL
)
"""

ADOPTION_RATE = f"""
SELECT month, site, sum(issued)::BIGINT AS issued, sum(new_customers)::BIGINT AS new_customers,
       {rounded_quotient_sql("100 * sum(issued)", "sum(new_customers)")} AS adoption_pct
FROM (
    SELECT month, site, 1 AS issued, 0 AS new_customers FROM {ISSUES} WHERE day {WINDOW}
    UNION ALL
    SELECT month, site, 0, new_customers FROM ({COHORT_SIZES})
) counts
GROUP BY month, site, site IS NULL AND counts.issued = 0
"""

_CENTS = "::DECIMAL(30, 2)"


def _kpi_select_list(where: str, product: str = "true", card: str = "true") -> str:
    """Build the SELECT list for the six KPIs from the shared, product and card type predicates."""
    proposals = f"FROM first_vs_repeat m WHERE {where} AND {product}"
    return f"""
    (SELECT coalesce(sum(proposals), 0)::BIGINT {proposals}) AS proposals,
    (SELECT coalesce(sum(first_proposals), 0)::BIGINT {proposals}) AS first_proposals,
    (SELECT coalesce(sum(repeat_proposals), 0)::BIGINT {proposals}) AS repeat_proposals,
    (SELECT coalesce(sum(issued), 0)::BIGINT FROM issuance m WHERE {where} AND {product}) AS issued,
    (SELECT coalesce(sum(volume_usd{_CENTS}), 0)::DOUBLE FROM volume m WHERE {where} AND {card}
    ) AS volume_usd,
    (SELECT coalesce(avg(adoption_pct), 0) FROM adoption m WHERE {where} AND adoption_pct > 0
    ) AS mean_adoption_pct"""


def _site_series_sql(
    mart: str, agg_expr: str, fill_value: str, where: str, sites: str = UNNEST_SITES
) -> str:
    return f"""(
    WITH points AS (SELECT month, site, {agg_expr} AS value FROM ({mart}) WHERE {where} GROUP BY ALL)
    SELECT month, site, coalesce(value, {fill_value}) AS value
    FROM (SELECT DISTINCT month, {sites} AS site FROM points) LEFT JOIN points USING (month, site)
    )"""


def _product_series_sql(where: str) -> str:
    mean = rounded_quotient_sql(f"sum(avg_spend_usd{_CENTS})", "count(*)")
    return f"""
    WITH points AS (
        SELECT month, product_name, {mean} AS mean FROM ({EARLY_SPEND}) WHERE {where} GROUP BY ALL
    )
    SELECT g.month, g.product_name, p.mean AS avg_spend_usd
    FROM (SELECT DISTINCT unnest((SELECT list(month) FROM points)) AS month, product_name FROM points) g
    LEFT JOIN points p ON p.month = g.month AND p.product_name IS NOT DISTINCT FROM g.product_name
    """


def _first_vs_repeat_series_sql(where: str) -> str:
    return f"""
    SELECT month, sum(first_proposals)::BIGINT AS first_proposals,
           sum(repeat_proposals)::BIGINT AS repeat_proposals
    FROM ({FIRST_VS_REPEAT}) WHERE {where} GROUP BY month
    """


_WITH_MARTS = f"""
WITH first_vs_repeat AS MATERIALIZED ({FIRST_VS_REPEAT}), issuance AS MATERIALIZED ({MONTHLY_ISSUANCE}),
     volume AS MATERIALIZED ({MONTHLY_VOLUME}), adoption AS MATERIALIZED ({ADOPTION_RATE})
"""
_HEADLINE_KPIS = f"({_WITH_MARTS} SELECT {_kpi_select_list(ON_SITES)})"
_ISSUED = "sum(issued)::BIGINT"
_WHOLE_DOLLARS = f"floor(sum(volume_usd{_CENTS}) + 0.5)::BIGINT"

KPI_TOTALS = f"SELECT * EXCLUDE (mean_adoption_pct) FROM {_HEADLINE_KPIS}"

MEAN_ADOPTION = f"SELECT mean_adoption_pct FROM {_HEADLINE_KPIS}"

KPI_DISPLAY = f"""
WITH figures AS (
    SELECT kpi, value, (value::DECIMAL(30, 8) * 100000000)::HUGEINT AS units,
           CASE WHEN kpi = 'mean_adoption_pct' THEN 0 WHEN value >= 1e9 THEN 3
                WHEN value >= 1e6 THEN 2 WHEN value >= 1e3 THEN 1 END AS power
    FROM (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM {_HEADLINE_KPIS}) ON COLUMNS(*) INTO NAME kpi VALUE value)
), tenths AS (
    SELECT *, (units // (1000000 * (1000 ** power)::HUGEINT) + 5) // 10 AS tenths FROM figures
)
SELECT kpi, value,
       CASE WHEN kpi = 'volume_usd' THEN '$' ELSE '' END ||
       CASE WHEN power = 0 AND value = 0 THEN '—'
            WHEN power IS NULL THEN format('{{:,}}', floor(value + 0.5)::BIGINT)
            ELSE concat(tenths // 10, '.', tenths % 10, ['%', 'K', 'M', 'B'][power + 1])
       END AS label
FROM tenths
"""

SERIES_FIRST_VS_REPEAT = _first_vs_repeat_series_sql(ON_SITES)

SERIES_ISSUANCE = f"""
SELECT month, site, value AS issued FROM {_site_series_sql(MONTHLY_ISSUANCE, _ISSUED, "0", ON_SITES)}
"""

SERIES_VOLUME = f"""
SELECT month, site, value AS volume_usd FROM {_site_series_sql(MONTHLY_VOLUME, _WHOLE_DOLLARS, "0", ON_SITES)}
"""

SERIES_EARLY_SPEND = _product_series_sql(ON_SITES)

SERIES_ADOPTION = f"""
SELECT month, site, value AS adoption_pct
FROM {_site_series_sql(ADOPTION_RATE, "max(adoption_pct)", "NULL", ON_SITES)}
"""

SERIES_WIDE = f"""
SELECT month, count(*) FILTER (site = 'MLA') AS mla, count(*) FILTER (site = 'MLB') AS mlb,
       count(*) FILTER (site = 'MLM') AS mlm
FROM {ISSUES} WHERE day {WINDOW} AND {ON_SITES} GROUP BY month
"""

AXIS_VALUES = f"""
SELECT axis, row_number() OVER (PARTITION BY axis ORDER BY value NULLS FIRST)::INT AS position, value
FROM (
    SELECT DISTINCT unnest(['month', 'product_name']) AS axis, unnest([month, product_name]) AS value
    FROM ({MONTHLY_ISSUANCE}) WHERE {ON_SITES}
)
"""

_SLICE_FILTER = "site IN ('MLA', 'MLB') AND month BETWEEN '2023-05' AND '2023-11'"
_PRODUCT_FILTER = "product_name = 'Full Brasil'"
_CARD_FILTER = "card_type = 'virtual'"

SLICE_BY_PRODUCT = (
    f"SELECT * FROM ({FIRST_VS_REPEAT}) WHERE {_SLICE_FILTER} AND {_PRODUCT_FILTER}"
)

SLICE_BY_CARD = (
    f"SELECT * FROM ({MONTHLY_VOLUME}) WHERE {_SLICE_FILTER} AND {_CARD_FILTER}"
)

_SLICE_KPIS = _kpi_select_list(
    """list_contains(s.sites, m.site) AND (s.month_from IS NULL OR m.month >= s.month_from)
       AND (s.month_to IS NULL OR m.month <= s.month_to)""",
    "(coalesce(s.product_name, 'all') = 'all' OR m.product_name = s.product_name)",
    "(coalesce(s.card_type, 'all') = 'all' OR m.card_type = s.card_type)",
)

KPIS_PER_SAVED_SLICE = (
    f"{_WITH_MARTS} SELECT slice_id, {_SLICE_KPIS} FROM report_slices s"
)

KPIS_ALL_FILTER_CHOICES = f"""
{_WITH_MARTS},
ranges AS (
    SELECT a.month AS month_from, b.month AS month_to,
           unnest([['MLA'], ['MLB'], ['MLM'], ['MLA', 'MLB'], ['MLA', 'MLM'], ['MLB', 'MLM'],
                   ['MLA', 'MLB', 'MLM']]) AS sites
    FROM {MONTHS} a JOIN {MONTHS} b ON a.month <= b.month
), choices AS (
    SELECT *, CASE WHEN product_id = 0 THEN 'all' ELSE {PRODUCT_NAME} END AS product_name,
           unnest(['all', 'contactless', 'virtual']) AS card_type
    FROM (SELECT *, unnest(range(10)) AS product_id FROM ranges)
)
SELECT array_to_string(s.sites, ',') AS sites, month_from, month_to, product_name, card_type,
       {_SLICE_KPIS}
FROM choices s
"""


def full_report(
    where: str = ON_SITES,
    sites: str = UNNEST_SITES,
    product: str = "true",
    card: str = "true",
) -> str:
    """Build the query for all KPIs and series from the shared, product and card type predicates."""
    return f"""
SELECT 'kpis' AS panel, NULL::VARCHAR AS month, category, value
FROM (
    UNPIVOT (
        SELECT COLUMNS(*)::DOUBLE FROM ({_WITH_MARTS} SELECT {_kpi_select_list(where, product, card)})
    ) ON COLUMNS(*) INTO NAME category VALUE value
)
UNION ALL
SELECT 'series_first_vs_repeat', month, unnest(['first_proposals', 'repeat_proposals']),
       unnest([first_proposals, repeat_proposals])
FROM ({_first_vs_repeat_series_sql(f"{where} AND {product}")})
UNION ALL
SELECT 'series_issuance', *
FROM {_site_series_sql(MONTHLY_ISSUANCE, _ISSUED, "0", f"{where} AND {product}", sites)}
UNION ALL
SELECT 'series_volume', *
FROM {_site_series_sql(MONTHLY_VOLUME, _WHOLE_DOLLARS, "0", f"{where} AND {card}", sites)}
UNION ALL
SELECT 'series_early_spend', * FROM ({_product_series_sql(f"{where} AND {product}")})
UNION ALL
SELECT 'series_adoption', *
FROM {_site_series_sql(ADOPTION_RATE, "max(adoption_pct)", "NULL", where, sites)}
"""


FULL_REPORT = full_report(
    "site IN ('MLA', 'MLB') AND month BETWEEN '2023-04' AND '2023-11'",
    "unnest(['MLA', 'MLB'])",
    _PRODUCT_FILTER,
    _CARD_FILTER,
)
