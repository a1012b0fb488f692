-- Conformed site table: null tokens to null, storage position.
-- DuckDB SQL over the raw exports registered as views under their table names.
SELECT CASE WHEN site_no IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE site_no END AS site_no, export_date, CASE WHEN site_name IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE site_name END AS site_name, CASE WHEN status_of_progress IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE status_of_progress END AS status_of_progress, CASE WHEN site_cluster_name IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE site_cluster_name END AS site_cluster_name, CASE WHEN display_on_web IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE display_on_web END AS display_on_web, date_start, othvr_date, latitude, longitude, CASE WHEN state_province IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE state_province END AS state_province, CASE WHEN structure_type IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE structure_type END AS structure_type, structure_height_ft, ground_elevation_ft, CASE WHEN fcc_registration_number IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE fcc_registration_number END AS fcc_registration_number, CASE WHEN address_line_2 IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE address_line_2 END AS address_line_2, CASE WHEN market_name IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE market_name END AS market_name, CASE WHEN legal_description IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE legal_description END AS legal_description,
       CAST(row_number() OVER () - 1 AS BIGINT) AS src_ord
FROM tower_sites
