-- New deals per carrier and tenth of its pre-screening score.
-- DuckDB SQL over the raw exports registered as views under their table names.
WITH d AS (SELECT *, row_number() OVER () AS ord FROM carrier_demand),
first_rows AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY site_no ORDER BY ord) = 1),
scores AS (
  SELECT site_no, 'AT&T' AS carrier, att_tlup AS score FROM first_rows
  UNION ALL SELECT site_no, 'T-Mobile', tmo_tlup FROM first_rows
  UNION ALL SELECT site_no, 'Verizon', vzw_tlup FROM first_rows
),
bands AS (SELECT CAST(k AS INT) AS band, k / 10.0::DOUBLE AS low, CASE WHEN k = 9 THEN 1.5 ELSE (k + 1) / 10.0::DOUBLE END AS high FROM range(10) t(k)),
newest AS (
  SELECT * FROM leasing_deals WHERE modified_at < DATE '2024-09-14' QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY modified_at DESC) = 1
),
deals AS (
  SELECT site_number, deal_status,
         CASE WHEN reporting_relationship = 'AT&T' THEN 'AT&T' WHEN reporting_relationship IN ('T-Mobile', 'Sprint') THEN 'T-Mobile'
              WHEN reporting_relationship = 'Verizon Wireless' THEN 'Verizon' END AS carrier
  FROM newest WHERE created_at >= DATE '2024-05-01' AND created_at < DATE '2024-09-14'
),
judged AS (
  SELECT s.carrier, b.band AS score_band,
         EXISTS (SELECT 1 FROM deals x WHERE x.site_number = s.site_no AND x.carrier = s.carrier) AS got,
         EXISTS (SELECT 1 FROM deals x WHERE x.site_number = s.site_no AND x.carrier = s.carrier AND x.deal_status = 'Fully Executed') AS executed
  FROM scores s LEFT JOIN bands b ON s.score >= b.low AND s.score < b.high AND s.score <= 1
)
SELECT carrier, score_band, count(*) AS sites, count(*) FILTER (WHERE got) AS sites_with_deal, count(*) FILTER (WHERE executed) AS sites_executed,
       count(*) FILTER (WHERE got) / CAST(count(*) AS DOUBLE) AS deal_share
FROM judged GROUP BY carrier, score_band
