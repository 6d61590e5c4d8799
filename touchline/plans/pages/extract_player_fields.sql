-- The leaves of every player record, found by opening objects until none is left.
WITH RECURSIVE
records AS (
    SELECT
        fetch_id, league, season,
        generate_subscripts(payload::JSON[], 1)::INT AS record_no,
        unnest(payload::JSON[]) AS node
    FROM (${league_payloads})
    WHERE variable = 'playersData' AND json_type(payload) = 'ARRAY'
),
nodes AS (
    SELECT fetch_id, league, season, record_no, NULL::VARCHAR AS field, node FROM records
    UNION ALL
    SELECT fetch_id, league, season, record_no, concat_ws('_', field, name), node -> name
    FROM (SELECT *, unnest(json_keys(node)) AS name FROM nodes WHERE json_type(node) = 'OBJECT')
)
SELECT fetch_id, record_no, field, league, season, json_array(node) ->> 0 AS field_value
FROM nodes
WHERE field IS NOT NULL AND json_type(node) IS DISTINCT FROM 'OBJECT'
