"""DuckDB reference queries for the export loader."""

EXACT_EXPORT_LINES = r"""
WITH split AS (SELECT line_id, string_split(raw_line, '|') AS f FROM purchase_export),
checked AS (
    SELECT line_id, f, CASE
        WHEN f IS NULL OR len(f) <> 7 THEN 'shape'
        WHEN NOT regexp_full_match(f[1], '\d{0,18}') THEN 'account_id'
        WHEN NOT regexp_full_match(f[6], '(-?\d{1,14}(\.\d{1,4})?)?') THEN 'amount_usd'
        WHEN f[7] <> '' AND NOT (
            regexp_full_match(f[7], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
            AND strftime(try_cast(f[7] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM f[7][:19]
            AND f[7] >= '0001'
        ) THEN 'op_at'
    END AS reject_reason
    FROM split
)
SELECT line_id, reject_reason, v[1]::BIGINT AS account_id, v[2] AS site, v[3] AS card_type,
       v[4] AS op_type, v[5] AS status, v[6]::DECIMAL(18, 4) AS amount_usd, v[7]::TIMESTAMP AS op_at
FROM (SELECT *, CASE WHEN reject_reason IS NULL THEN [nullif(x, '') FOR x IN f] END AS v FROM checked)
"""

PURCHASE_EXPORT_LOAD = (
    f"SELECT * REPLACE (amount_usd::DOUBLE AS amount_usd) FROM ({EXACT_EXPORT_LINES})"
)
