-- Every entry of every team's history on every usable page.
WITH
teams AS (
    SELECT fetch_id, league, season, unnest(map_entries(payload::MAP(VARCHAR, JSON))) AS listing
    FROM (${league_payloads})
    WHERE variable = 'teamsData' AND json_type(payload) = 'OBJECT'
),
entries AS (
    SELECT
        fetch_id, league,
        season AS page_season,
        try_cast(listing.key AS BIGINT) AS team_id,
        listing.value ->> 'title' AS team,
        unnest((listing.value -> 'history')::JSON[]) AS entry,
        generate_subscripts((listing.value -> 'history')::JSON[], 1)::INT AS entry_no
    FROM teams
),
texts AS (
    SELECT
        * EXCLUDE (entry),
        map_concat(
            map_from_entries([(lower(name), entry ->> name) FOR name IN json_keys(entry)]),
            MAP {
                'ppda_att': entry ->> '/ppda/att',
                'ppda_def': entry ->> '/ppda/def',
                'ppda_allowed_att': entry ->> '/ppda_allowed/att',
                'ppda_allowed_def': entry ->> '/ppda_allowed/def'
            }
        ) AS field
    FROM entries
    WHERE team_id IS NOT NULL
)
SELECT * FROM (${typed_team_fields})
