-- Towers per owner group within half a mile.
-- DuckDB SQL over the raw exports registered as views under their table names.
WITH sites_all AS (SELECT *, row_number() OVER () AS ord FROM tower_sites),
s AS (SELECT * FROM sites_all WHERE export_date = DATE '2024-09-13'),
l AS (SELECT *, row_number() OVER () AS lord FROM tenant_leases),
le AS (SELECT * FROM l WHERE export_date = DATE '2024-09-13'),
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
)
SELECT site_no, split_part(site_owner, ' ', 1) AS owner_group, CAST(count(DISTINCT tower_id) AS BIGINT) AS towers,
       min(distance_miles) AS nearest_miles
FROM pairs WHERE site_owner IS NOT NULL GROUP BY 1, 2
