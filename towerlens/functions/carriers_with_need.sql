-- How many carriers show high need or new coverage.
-- DuckDB SQL over the raw exports registered as views under their table names.
SELECT site_no, att_overall_need, vzw_overall_need, tmo_overall_need,
       CAST((CASE WHEN position('High Need' IN coalesce(att_overall_need, '')) > 0 OR position('New Coverage' IN coalesce(att_overall_need, '')) > 0 THEN 1 ELSE 0 END) + (CASE WHEN position('High Need' IN coalesce(vzw_overall_need, '')) > 0 OR position('New Coverage' IN coalesce(vzw_overall_need, '')) > 0 THEN 1 ELSE 0 END) + (CASE WHEN position('High Need' IN coalesce(tmo_overall_need, '')) > 0 OR position('New Coverage' IN coalesce(tmo_overall_need, '')) > 0 THEN 1 ELSE 0 END) AS BIGINT) AS carriers_with_need
FROM carrier_demand
