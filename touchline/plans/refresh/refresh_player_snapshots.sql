-- The records of added and replaced snapshots, and the stored rows of all others.
WITH
offered AS (
    SELECT
        league, season,
        arg_max(payload, fetch_id) AS payload,
        CASE WHEN is_stored IS NULL THEN 'added' WHEN season = 2020 THEN 'replaced' END AS origin
    FROM (${league_payloads})
    LEFT JOIN (SELECT DISTINCT league, season, TRUE AS is_stored FROM player_seasons)
        USING (league, season)
    WHERE variable = 'playersData' AND json_type(payload) = 'ARRAY'
    GROUP BY league, season, is_stored
),
written AS (SELECT * FROM offered WHERE origin IS NOT NULL),
texts AS (
    SELECT
        league, season, origin,
        map_concat(
            map_from_entries([(name, record ->> name) FOR name IN json_keys(record)]),
            MAP {'yellow': record ->> '/cards/yellow', 'red': record ->> '/cards/red'}
        ) AS field
    FROM (SELECT * EXCLUDE (payload), unnest(payload::JSON[]) AS record FROM written)
    WHERE json_type(record) = 'OBJECT'
)
SELECT
    league, season, origin,
    whole['id'] AS player_id,
    field['player_name'] AS player_name,
    field['team_title'] AS team_title,
    field['position'] AS position,
    try_cast(whole['games'] AS INT) AS games,
    try_cast(whole['time'] AS INT) AS minutes,
    try_cast(whole['goals'] AS INT) AS goals,
    try_cast(whole['assists'] AS INT) AS assists,
    try_cast(whole['yellow'] AS INT) AS cards_yellow,
    try_cast(whole['red'] AS INT) AS cards_red,
    number['xG'] AS xg,
    number['xA'] AS xa
FROM (${typed_fields})
UNION ALL BY NAME
SELECT
    * EXCLUDE (saved_at) REPLACE (
        if(isfinite(xg), xg, NULL) AS xg, if(isfinite(xa), xa, NULL) AS xa
    ),
    'stored' AS origin
FROM player_seasons
ANTI JOIN written USING (league, season)
