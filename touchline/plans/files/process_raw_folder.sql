-- The processed table, with the lines of the team files in place of the stored results.
WITH team_matches AS (
    SELECT *, row_number() OVER (ORDER BY file_path, line_index NULLS FIRST) AS row_id
    FROM (${read_team_files})
)
SELECT * FROM (${build_match_features})
