-- The typed cells of every data line, with its calendar columns.
WITH texts AS (SELECT * EXCLUDE (line_no) FROM (${team_file_cells}))
SELECT
    *,
    kickoff::DATE AS match_date,
    (year(kickoff) - (month(kickoff) < 8)::INT)::INT AS season,
    coalesce(h_a = 'h', FALSE)::INT AS is_home
FROM (${typed_team_fields})
