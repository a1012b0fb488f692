-- Counts of consecutive deal status pairs.
-- DuckDB SQL over the raw exports registered as views under their table names.
WITH v AS (SELECT DISTINCT ON (deal_id, modified_at) deal_id, modified_at, deal_status FROM leasing_deals),
p AS (
  SELECT deal_id, lag(deal_status) OVER w AS from_status, deal_status AS to_status, row_number() OVER w AS rn
  FROM v WINDOW w AS (PARTITION BY deal_id ORDER BY modified_at)
)
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions, CAST(count(DISTINCT deal_id) AS BIGINT) AS deals
FROM p WHERE rn > 1 GROUP BY from_status, to_status
