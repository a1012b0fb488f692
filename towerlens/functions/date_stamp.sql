-- Run-date stamps.
-- DuckDB SQL over the raw exports registered as views under their table names.
SELECT DISTINCT export_date, strftime(export_date, '%Y%m%d') AS stamp_compact,
       strftime(export_date, '%-m_%-d_%Y') AS stamp_unpadded, strftime(export_date, '%m-%d-%y') AS stamp_short
FROM tower_sites
