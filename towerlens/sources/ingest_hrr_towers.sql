-- Conformed high-rent towers.
-- DuckDB SQL over the raw exports registered as views under their table names.
SELECT tower_id, site_name, site_owner, split_part(site_owner, ' ', 1) AS owner_group, latitude, longitude
FROM hrr_towers
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
