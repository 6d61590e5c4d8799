-- Results by expected goals against real results.
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY league, season) AS share
FROM (
    SELECT
        league, season,
        CASE WHEN xg - xga > 0.5 THEN 'w' WHEN xg - xga < -0.5 THEN 'l' ELSE 'd' END
            AS expected_result,
        CASE WHEN scored > missed THEN 'w' WHEN scored < missed THEN 'l' ELSE 'd' END
            AS actual_result,
        count(*) AS n_rows
    FROM (${clean_team_matches})
    WHERE xg + xga + scored + missed IS NOT NULL
    GROUP BY ALL
)
