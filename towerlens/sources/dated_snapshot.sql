-- Site export of the run date (the default export date here).
-- DuckDB SQL over the raw exports registered as views under their table names.
SELECT * FROM tower_sites WHERE export_date = DATE '2024-09-13'
