-- Conformed demand table.
-- DuckDB SQL over the raw exports registered as views under their table names.
SELECT CASE WHEN site_no IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE site_no END AS site_no, CASE WHEN market IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE market END AS market, att_tlup, CASE WHEN att_overall_need IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE att_overall_need END AS att_overall_need, tmo_tlup, CASE WHEN tmo_overall_need IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE tmo_overall_need END AS tmo_overall_need, vzw_tlup, CASE WHEN vzw_overall_need IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE vzw_overall_need END AS vzw_overall_need, CASE WHEN list_name IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE list_name END AS list_name,
       CAST(row_number() OVER () - 1 AS BIGINT) AS src_ord
FROM carrier_demand
