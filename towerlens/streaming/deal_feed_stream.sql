-- Current version of every deal over the whole feed.
-- DuckDB SQL over the raw exports registered as views under their table names.
SELECT deal_id, site_number, deal_status, reporting_relationship, project_type, created_at, modified_at, ingested_at, comments FROM (
  SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY modified_at DESC) AS rn FROM leasing_deals
) WHERE rn = 1
