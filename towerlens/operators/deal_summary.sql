-- Per site: open deals and carrier flags.
-- DuckDB SQL over the raw exports registered as views under their table names.
WITH versions AS (
  SELECT * FROM leasing_deals WHERE modified_at < DATE '2024-09-13' + INTERVAL 1 DAY
),
current_deals AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY modified_at DESC) AS rn FROM versions
  ) WHERE rn = 1
),
open_deals AS (
  SELECT * FROM current_deals WHERE deal_status IS NULL OR deal_status NOT IN ('Fully Executed', 'Dead Deal')
),
deal_summary AS (
  SELECT site_number AS site_no,
         CAST(count(*) AS BIGINT) AS deals_in_progress,
         coalesce(bool_or(coalesce(reporting_relationship = 'AT&T', false)), false) AS att_in_progress_deal,
         coalesce(bool_or(coalesce(reporting_relationship = 'Dish', false)), false) AS dish_in_progress_deal,
         coalesce(bool_or(coalesce(reporting_relationship IN ('T-Mobile', 'Sprint'), false)), false) AS tmobile_in_progress_deal,
         coalesce(bool_or(coalesce(reporting_relationship = 'Verizon Wireless', false)), false) AS verizon_in_progress_deal,
         coalesce(bool_or(coalesce(reporting_relationship = 'Other', false)), false) AS other_in_progress_deal
  FROM open_deals WHERE site_number IS NOT NULL GROUP BY site_number
)
SELECT * FROM deal_summary
