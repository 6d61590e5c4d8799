-- The table rebuilt from all rows, and what the later loads did to each row.
SELECT
    * EXCLUDE (first_load, last_load),
    CASE
        WHEN first_load IS NULL THEN 'inserted'
        WHEN first_load < last_load THEN 'replaced'
        ELSE 'kept'
    END AS change_kind
FROM (${build_match_features})
JOIN (
    SELECT
        team_id, kickoff,
        max(row_id) FILTER (loaded_at < '2022-01-01') AS first_load,
        max(row_id) AS last_load
    FROM team_matches
    GROUP BY team_id, kickoff
) USING (team_id, kickoff)
