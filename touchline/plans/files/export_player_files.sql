-- Every snapshot row, with nulls for empty text and non-finite numbers.
SELECT * REPLACE (
    nullif(league, '') AS league,
    nullif(player_name, '') AS player_name,
    nullif(team_title, '') AS team_title,
    nullif(position, '') AS position,
    if(isfinite(xg), xg, NULL) AS xg,
    if(isfinite(xa), xa, NULL) AS xa
)
FROM player_seasons
