-- All team rows of the three sources.
SELECT 'store' AS source, * FROM (${finite_team_loads})
UNION ALL BY NAME
SELECT 'file' AS source, * EXCLUDE (line_index, match_date, season, is_home)
FROM (${read_team_files})
UNION ALL BY NAME
SELECT 'page' AS source, * EXCLUDE (page_season, entry_no) FROM (${extract_team_histories})
