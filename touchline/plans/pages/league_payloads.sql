-- The valid payloads of pages whose url names a league and a season.
SELECT
    fetch_id, variable,
    string_split(url, '/')[-2] AS league,
    try_cast(string_split(url, '/')[-1] AS INT) AS season,
    try_cast(json_text AS JSON) AS payload
FROM (${extract_script_payloads})
JOIN league_pages USING (fetch_id)
WHERE source = 'league' AND is_valid AND regexp_full_match(url, '.*/league/[^/]+/\d+')
