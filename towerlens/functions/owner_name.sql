-- Owner group: owner text up to the first space.
-- DuckDB SQL over the raw exports registered as views under their table names.
SELECT tower_id, site_owner, split_part(site_owner, ' ', 1) AS owner_group FROM hrr_towers
