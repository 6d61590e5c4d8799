-- Every roster row, with nulls for empty text.
SELECT * REPLACE (
    nullif(player, '') AS player,
    nullif(h_a, '') AS h_a,
    nullif(position, '') AS position,
    nullif(date_text, '') AS date_text
)
FROM (${finite_rosters})
