-- The last five distinct roster rows.
SELECT DISTINCT * FROM (${finite_rosters}) ORDER BY match_id DESC, roster_id DESC LIMIT 5
