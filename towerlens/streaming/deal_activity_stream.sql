-- Daily deal updates per carrier, late versions left out.
-- DuckDB SQL over the raw exports registered as views under their table names.
WITH v AS (SELECT DISTINCT ON (deal_id, modified_at) * FROM leasing_deals),
earlier AS (
  SELECT ingested_at, max(modified_at) AS m FROM v GROUP BY ingested_at
),
prefix AS (
  SELECT ingested_at, max(m) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
  FROM earlier
),
judged AS (
  SELECT v.*, p.before_max IS NOT NULL AND p.before_max > v.modified_at + INTERVAL 31 DAY AS late
  FROM v JOIN prefix p USING (ingested_at)
)
SELECT CAST(modified_at AS DATE) AS activity_date, reporting_relationship,
       CAST(count(*) AS BIGINT) AS versions,
       CAST(count(*) FILTER (WHERE deal_status IN ('Fully Executed', 'Dead Deal')) AS BIGINT) AS closed
FROM judged WHERE NOT late GROUP BY 1, 2
