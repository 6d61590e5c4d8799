-- Every player record of both sides on every usable page.
WITH
records AS (
    SELECT * EXCLUDE (payload), unnest((payload -> '$$.h.*') || (payload -> '$$.a.*')) AS record
    FROM (${roster_payloads})
),
texts AS (
    SELECT *, map_from_entries([(name, record ->> name) FOR name IN json_keys(record)]) AS field
    FROM records
)
SELECT
    fetch_id, match_id, date_text, home_score, away_score,
    whole['id'] AS roster_id,
    whole['team_id'] AS team_id,
    whole['player_id'] AS player_id,
    whole['roster_in'] AS roster_in,
    whole['roster_out'] AS roster_out,
    field['player'] AS player,
    field['h_a'] AS h_a,
    field['position'] AS position,
    try_cast(whole['positionOrder'] AS INT) AS position_order,
    try_cast(whole['time'] AS INT) AS minutes,
    try_cast(whole['goals'] AS INT) AS goals,
    try_cast(whole['own_goals'] AS INT) AS own_goals,
    try_cast(whole['shots'] AS INT) AS shots,
    try_cast(whole['key_passes'] AS INT) AS key_passes,
    try_cast(whole['assists'] AS INT) AS assists,
    try_cast(whole['yellow_card'] AS INT) AS yellow_card,
    try_cast(whole['red_card'] AS INT) AS red_card,
    number['xG'] AS xg,
    number['xA'] AS xa,
    number['xGChain'] AS xg_chain,
    number['xGBuildup'] AS xg_buildup
FROM (${typed_fields})
WHERE whole['id'] IS NOT NULL
