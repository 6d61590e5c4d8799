-- The legacy table set against the processed one.
SELECT * REPLACE (
    if(isfinite(corr_legacy), corr_legacy, NULL) AS corr_legacy,
    if(isfinite(corr_prematch), corr_prematch, NULL) AS corr_prematch
)
FROM (
    SELECT
        fair.season,
        count(*) AS n_rows,
        count(*) FILTER (legacy.season_points IS NULL) AS legacy_null,
        count(*) FILTER (legacy.season_points != fair.season_points) AS legacy_different,
        corr(fair.pts, legacy.avgn_points) AS corr_legacy,
        corr(fair.pts, fair.avgn_points) FILTER (legacy.avgn_points IS NOT NULL) AS corr_prematch
    FROM (${build_match_features}) AS fair
    JOIN (${build_match_features_as_written}) AS legacy USING (team_id, kickoff)
    GROUP BY fair.season
)
