-- Every record of each league season's last usable page, by every field that the page has.
WITH
newest AS (
    SELECT * FROM (${league_payloads})
    WHERE variable = 'playersData' AND json_type(payload) = 'ARRAY'
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY league, season)
),
items AS (
    SELECT
        fetch_id, league, season,
        generate_subscripts(payload::JSON[], 1)::INT AS record_no,
        unnest(payload::JSON[]) AS item
    FROM newest
),
fields AS (SELECT fetch_id, record_no, field, field_value FROM (${extract_player_fields})),
headers AS (
    SELECT *, (row_number() OVER (PARTITION BY fetch_id ORDER BY field))::INT AS column_no
    FROM (SELECT DISTINCT fetch_id, field FROM fields)
)
SELECT league, season, record_no, field, column_no, nullif(field_value, '') AS field_value
FROM items
JOIN headers USING (fetch_id)
LEFT JOIN fields USING (fetch_id, record_no, field)
WHERE json_type(item) = 'OBJECT'
