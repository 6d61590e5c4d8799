-- How the header of every team file fits the declared names.
SELECT
    file_path,
    lines IS NOT NULL AS is_team_file,
    league, team_id, team,
    len(lines) AS data_lines,
    len([name FOR name IN declared IF NOT list_contains(names, name)])::INT AS absent_columns,
    len([name FOR name IN names IF NOT list_contains(declared, name)])::INT AS unknown_columns
FROM team_files
LEFT JOIN (
    SELECT
        *,
        [
            'h_a', 'xg', 'xga', 'npxg', 'npxga', 'deep', 'deep_allowed', 'scored', 'missed', 'xpts',
            'result', 'date', 'wins', 'draws', 'loses', 'pts', 'npxgd', 'ppda_att', 'ppda_def',
            'ppda_allowed_att', 'ppda_allowed_def'
        ] AS declared
    FROM (${team_file_lines})
) USING (file_path)
