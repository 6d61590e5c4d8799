-- What becomes of every line of the team files, and which of its cells cannot be read.
WITH
texts AS (${team_file_cells}),
lines AS (
    SELECT
        file_path, line_no, line_index, league, team_id,
        try_strptime(field['date'], ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS kickoff,
        [
            name FOR name IN list_sort(map_keys(field))
            IF field[name] IS NOT NULL AND CASE
                WHEN name = 'date' THEN kickoff IS NULL
                WHEN name IN ('scored', 'missed', 'wins', 'draws', 'loses', 'pts')
                    THEN try_cast(whole[name] AS INT) IS NULL
                WHEN name IN (
                    'xg', 'xga', 'npxg', 'npxga', 'npxgd', 'xpts', 'deep', 'deep_allowed',
                    'ppda_att', 'ppda_def', 'ppda_allowed_att', 'ppda_allowed_def'
                ) THEN number[name] IS NULL
            END
        ] AS unreadable
    FROM (${typed_fields})
)
SELECT
    file_path, line_no, league, team_id, kickoff,
    CASE
        WHEN kickoff IS NULL THEN 'no_kickoff'
        WHEN row_number() OVER (
            PARTITION BY team_id, kickoff
            ORDER BY file_path DESC, line_index DESC NULLS LAST, line_no DESC
        ) > 1 THEN 'superseded'
        WHEN is_stored THEN 'already_stored'
        ELSE 'imported'
    END AS outcome,
    nullif(array_to_string(unreadable, ','), '') AS unreadable
FROM lines
LEFT JOIN (SELECT DISTINCT team_id, kickoff, TRUE AS is_stored FROM team_matches)
    USING (team_id, kickoff)
