-- The exported lines and, after them in each file, the new matches, linked by all rosters.
WITH
stored AS (SELECT *, 'stored' AS origin FROM (${exported_lines})),
added AS (
    WITH matches AS (SELECT * FROM (${refresh_team_matches}) WHERE origin = 'new')
    SELECT
        * EXCLUDE (n_stored),
        coalesce(n_stored, 0) + row_number() OVER (PARTITION BY file_path ORDER BY kickoff) - 1
            AS line_index
    FROM (${filed_matches})
    LEFT JOIN (SELECT file_path, count(*) AS n_stored FROM stored GROUP BY ALL) USING (file_path)
),
refreshed_rosters AS (SELECT * FROM rosters UNION ALL BY NAME SELECT * FROM (${refresh_rosters})),
match_days AS (
    WITH rosters AS (SELECT * FROM refreshed_rosters)
    SELECT team_id, match_date, max(match_id) AS match_id FROM (${match_participants}) GROUP BY ALL
)
SELECT lines.*, match_id
FROM (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM added) AS lines
LEFT JOIN match_days ON match_days.team_id = lines.team_id AND match_date = kickoff::DATE
