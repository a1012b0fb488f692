-- Each distinct deal version once.
-- DuckDB SQL over the raw exports registered as views under their table names.
SELECT DISTINCT ON (deal_id, modified_at) deal_id, site_number, deal_status, reporting_relationship, project_type, created_at, modified_at, ingested_at, comments FROM leasing_deals
