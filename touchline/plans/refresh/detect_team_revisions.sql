-- Published figures that differ from the stored ones.
SELECT *
FROM (
    SELECT
        team_id, kickoff, fetch_id,
        unnest(['xg', 'xga', 'npxg', 'npxga', 'xpts', 'scored', 'missed', 'pts']) AS measure,
        unnest([s.xg, s.xga, s.npxg, s.npxga, s.xpts, s.scored, s.missed, s.pts]) AS stored_value,
        unnest([p.xg, p.xga, p.npxg, p.npxga, p.xpts, p.scored, p.missed, p.pts]) AS published_value
    FROM (${clean_team_matches}) AS s
    JOIN (${published_matches}) AS p USING (team_id, kickoff)
)
WHERE published_value IS NOT NULL
    AND (stored_value IS NULL OR abs(published_value - stored_value) > 1e-6)
