-- Vacant sites where a carrier shows need but has no open deal.
-- DuckDB SQL over the raw exports registered as views under their table names.
WITH sites_all AS (SELECT *, row_number() OVER () AS ord FROM tower_sites),
s AS (SELECT * FROM sites_all WHERE export_date = DATE '2024-09-13'),
l AS (SELECT *, row_number() OVER () AS lord FROM tenant_leases),
le AS (SELECT * FROM l WHERE export_date = DATE '2024-09-13'),
eligible AS (
  SELECT * FROM s
  WHERE (status_of_progress IS NULL OR status_of_progress IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') OR status_of_progress = 'Built')
    AND site_cluster_name = site_no
),
excluded AS (
  SELECT site_no FROM le WHERE is_active = 'Yes'
  UNION SELECT site_no FROM le
        WHERE is_active = 'No' AND termination_date IS NULL AND commencement_date > (DATE '2024-09-13' - INTERVAL 18 MONTH)
  UNION SELECT site_no FROM eligible
        WHERE date_start > (DATE '2024-09-13' - INTERVAL 18 MONTH) AND EXISTS (SELECT 1 FROM le WHERE le.site_no = eligible.site_no)
  UNION SELECT site_no FROM eligible WHERE display_on_web IS DISTINCT FROM 'Yes'
  UNION SELECT site_no FROM eligible WHERE othvr_date > (DATE '2024-09-13' - INTERVAL 18 MONTH)
),
vacant AS (
  SELECT * FROM eligible e WHERE NOT EXISTS (SELECT 1 FROM excluded x WHERE x.site_no = e.site_no)
),
lease_facts AS (
  SELECT site_no, count(*) AS n, max(termination_date) AS last_term,
         bool_or(termination_date IS NULL) AS open_ended
  FROM le GROUP BY site_no
),
dated AS (
  SELECT v.*,
         CASE WHEN f.n > 0 THEN 'Naked' ELSE 'Always Naked' END AS vacancy_status,
         CASE WHEN f.n > 0 THEN CAST(f.last_term AS DATE) END AS tenant_termination_date,
         CASE WHEN f.n > 0 THEN CAST(f.last_term AS DATE)
              ELSE coalesce(CAST(v.date_start AS DATE), CAST(v.othvr_date AS DATE), DATE '2014-01-01') END AS vacancy_date
  FROM vacant v LEFT JOIN lease_facts f ON f.site_no = v.site_no
  WHERE NOT coalesce(f.open_ended, false)
),
timed AS (
  SELECT * EXCLUDE (ord),
         CAST(date_diff('day', vacancy_date, DATE '2024-09-13') AS BIGINT) AS vacancy_days,
         CAST(date_diff('day', vacancy_date, DATE '2024-09-13') // 30 AS BIGINT) AS vacancy_months,
         CAST(date_diff('day', vacancy_date, DATE '2024-09-13') // 365 AS BIGINT) AS vacancy_years,
         ord
  FROM dated
),
first_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY site_no
      ORDER BY CASE WHEN status_of_progress IS NULL OR status_of_progress IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN 0 ELSE 1 END, ord) AS rn
    FROM timed
  ) WHERE rn = 1
),
kept AS (SELECT * FROM first_rows WHERE date_start IS NOT NULL),
versions AS (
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
),
demand_first AS (
  SELECT * EXCLUDE (rn, dord) FROM (
    SELECT *, row_number() OVER (PARTITION BY site_no ORDER BY dord) AS rn
    FROM (SELECT *, row_number() OVER () AS dord FROM carrier_demand)
  ) WHERE rn = 1
),
decom_parsed AS (
  SELECT *, CASE WHEN created_date IS NULL OR created_date IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL
       ELSE coalesce(
         CASE WHEN regexp_full_match(created_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(created_date, '%m/%d/%Y') END,
         CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(created_date, '%Y-%m-%d') END,
         CASE WHEN regexp_full_match(created_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(created_date, '%m/%d/%Y %H:%M') END,
         CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(created_date, '%Y-%m-%d %H:%M:%S') END,
         error('unreadable created_date: ' || created_date))
  END AS created_at, row_number() OVER () AS dord
  FROM decom_projects
),
decom_latest AS (
  SELECT site_number AS site_no, project_id, created_at,
         legacy_decom_status AS decom_status, project_status AS decom_project_status,
         property_restored_date AS decom_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY site_number ORDER BY created_at DESC NULLS LAST, dord) AS rn
    FROM decom_parsed
  ) WHERE rn = 1
),
fin_all AS (
  SELECT *, row_number() OVER () AS ford, CASE WHEN source_file = 'data.xlsx' THEN CAST(0 AS HUGEINT)
            WHEN regexp_full_match(source_file, 'data \(([0-9]+)\)\.xlsx')
            THEN CAST(regexp_extract(source_file, 'data \(([0-9]+)\)\.xlsx', 1) AS HUGEINT) END AS version FROM site_financials
),
fin_latest AS (
  SELECT * FROM fin_all WHERE version = (SELECT max(version) FROM fin_all)
),
fin_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tower_number ORDER BY ford) AS rn FROM fin_latest
  ) WHERE rn = 1
),
requests AS (
  SELECT site_no, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY site_no ORDER BY ord) AS rn FROM s
  ) WHERE rn = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL
),
towers AS (
  SELECT * FROM hrr_towers WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
all_pairs AS (
  SELECT r.site_no, t.tower_id, t.site_owner, t.site_name,
         2 * 3958.7613 * asin(sqrt(
           pow(sin(radians(t.latitude - r.latitude) / 2), 2)
           + cos(radians(r.latitude)) * cos(radians(t.latitude)) * pow(sin(radians(t.longitude - r.longitude) / 2), 2)
         )) AS distance_miles
  FROM requests r CROSS JOIN towers t
),
pairs AS (SELECT * FROM all_pairs WHERE distance_miles <= 0.5),
nearest AS (
  SELECT site_no, owner_group, tower_id, site_name, distance_miles FROM (
    SELECT *, split_part(site_owner, ' ', 1) AS owner_group,
           row_number() OVER (PARTITION BY site_no, split_part(site_owner, ' ', 1)
                              ORDER BY round(distance_miles, 9), tower_id) AS rn
    FROM pairs WHERE site_owner IS NOT NULL
  ) WHERE rn = 1
),
nearby_pivot AS (
  SELECT site_no,
         max(CASE WHEN owner_group = 'ATT' THEN site_name END) AS att_hrr_under_half_mile,
         max(CASE WHEN owner_group = 'T-Mobile' THEN site_name END) AS tmobile_hrr_under_half_mile,
         max(CASE WHEN owner_group = 'Verizon' THEN site_name END) AS verizon_hrr_under_half_mile
  FROM nearest GROUP BY site_no
),
report AS (
  SELECT k.site_no, k.export_date, k.status_of_progress, k.site_cluster_name, k.display_on_web, k.date_start, k.othvr_date, k.latitude, k.longitude, k.state_province, k.structure_type, k.structure_height_ft,
         k.vacancy_status,
         strftime(k.tenant_termination_date, '%m/%d/%Y') AS tenant_termination_date,
         strftime(k.vacancy_date, '%m/%d/%Y') AS vacancy_date,
         k.vacancy_months, k.vacancy_years,
         coalesce(d.deals_in_progress, 0) AS deals_in_progress,
         coalesce(d.att_in_progress_deal, false) AS att_in_progress_deal,
         coalesce(d.dish_in_progress_deal, false) AS dish_in_progress_deal,
         coalesce(d.tmobile_in_progress_deal, false) AS tmobile_in_progress_deal,
         coalesce(d.verizon_in_progress_deal, false) AS verizon_in_progress_deal,
         coalesce(d.other_in_progress_deal, false) AS other_in_progress_deal,
         m.att_tlup, m.att_overall_need, m.tmo_tlup, m.tmo_overall_need, m.vzw_tlup, m.vzw_overall_need,
         CAST((CASE WHEN position('High Need' IN coalesce(m.att_overall_need, '')) > 0 OR position('New Coverage' IN coalesce(m.att_overall_need, '')) > 0 THEN 1 ELSE 0 END) + (CASE WHEN position('High Need' IN coalesce(m.vzw_overall_need, '')) > 0 OR position('New Coverage' IN coalesce(m.vzw_overall_need, '')) > 0 THEN 1 ELSE 0 END) + (CASE WHEN position('High Need' IN coalesce(m.tmo_overall_need, '')) > 0 OR position('New Coverage' IN coalesce(m.tmo_overall_need, '')) > 0 THEN 1 ELSE 0 END) AS BIGINT) AS carriers_with_need,
         x.decom_status, x.decom_project_status, x.decom_date,
         f.tcf_status, f.site_monthly_percentage_rev_share, f.gross_monthly_rent, f.monthly_fixed_rev_share, f.net_monthly_rent, f.monthly_cam, f.net_monthly_rent_incl_cam, f.monthly_ground_rent, f.monitoring_expense, f.insurance_expense, f.property_tax_expense, f.utilities_expense, f.maintenance_expense, f.monthly_site_operating_expenses, f.monthly_site_tcf, f.monthly_site_tcf_incl_cam,
         p.att_hrr_under_half_mile, p.tmobile_hrr_under_half_mile, p.verizon_hrr_under_half_mile,
         k.site_name AS _site_name
  FROM kept k
  LEFT JOIN deal_summary d ON d.site_no = k.site_no
  LEFT JOIN demand_first m ON m.site_no = k.site_no
  LEFT JOIN decom_latest x ON x.site_no = k.site_no
  LEFT JOIN fin_first f ON f.tower_number = k.site_no
  LEFT JOIN nearby_pivot p ON p.site_no = k.site_no
),
entries AS (
  SELECT site_no, 'AT&T' AS carrier, att_overall_need AS overall_need, att_tlup AS tlup, att_in_progress_deal AS has_deal, vacancy_months FROM report
  UNION ALL SELECT site_no, 'T-Mobile', tmo_overall_need, tmo_tlup, tmobile_in_progress_deal, vacancy_months FROM report
  UNION ALL SELECT site_no, 'Verizon', vzw_overall_need, vzw_tlup, verizon_in_progress_deal, vacancy_months FROM report
)
SELECT site_no, carrier, overall_need, tlup, vacancy_months FROM entries
WHERE (position('High Need' IN coalesce(overall_need, '')) > 0 OR position('New Coverage' IN coalesce(overall_need, '')) > 0)
  AND NOT has_deal
