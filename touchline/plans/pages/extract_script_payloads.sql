-- Each page's first payload of every variable, decoded one escape at a time.
WITH
attempts AS (
    SELECT 'league' AS source, * FROM league_pages UNION ALL SELECT 'match', * FROM match_pages
),
found AS (
    SELECT
        source, fetch_id, variable,
        regexp_extract_all(
            html, 'var\s+' || variable || '\s*=\s*JSON\.parse\(''((?:[^''\\]|\\.)*)''', 1
        )[1] AS escaped
    FROM (SELECT *, unnest(['teamsData', 'playersData', 'rostersData']) AS variable FROM attempts)
    WHERE status = 200
)
SELECT
    source, fetch_id, variable,
    array_to_string([
        CASE
            WHEN piece IN ('\\', '\''') THEN piece[2]
            WHEN piece[1] = '\' AND len(piece) > 2 THEN chr(('0x' || piece[3:])::INT)
            ELSE piece
        END
        FOR piece IN regexp_extract_all(
            escaped, '\\x[[:xdigit:]]{2}|\\u[[:xdigit:]]{4}|\\.|[^\\]+'
        )
    ], '') AS json_text,
    json_valid(json_text) AS is_valid
FROM found
WHERE escaped IS NOT NULL
