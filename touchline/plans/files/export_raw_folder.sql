-- The processed table of the stored results as their files name them, with each row's line.
WITH lines AS (${exported_lines})
SELECT *
FROM (SELECT file_path, line_index, team_id, kickoff FROM lines)
JOIN (
    WITH team_matches AS (
        SELECT * EXCLUDE (file_path, line_index),
            row_number() OVER (ORDER BY team_id, kickoff) AS row_id
        FROM lines
    )
    SELECT * FROM (${build_match_features})
) USING (team_id, kickoff)
