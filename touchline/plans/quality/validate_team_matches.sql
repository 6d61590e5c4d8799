-- Every rule that a loaded row breaks.
SELECT *
FROM (
    SELECT
        row_id, league, team_id,
        unnest([
            if(kickoff IS NULL, 'no_kickoff', NULL),
            if(kickoff IS NOT NULL AND row_id < last_load, 'superseded', NULL),
            if(h_a IN ('h', 'a'), NULL, 'bad_side'),
            if(scored IS NULL OR missed IS NULL, 'no_score', NULL),
            if(
                CASE
                    WHEN scored > missed THEN result = 'w' AND outcome = [3, 1, 0, 0]
                    WHEN scored = missed THEN result = 'd' AND outcome = [1, 0, 1, 0]
                    WHEN scored < missed THEN result = 'l' AND outcome = [0, 0, 0, 1]
                    ELSE TRUE
                END,
                NULL, 'bad_outcome'
            ),
            if(isfinite(gap) AND abs(gap) > 0.001, 'bad_npxgd', NULL)
        ]) AS rule
    FROM (
        SELECT
            *,
            max(row_id) OVER (PARTITION BY team_id, kickoff) AS last_load,
            [pts, wins, draws, loses] AS outcome,
            npxgd - (npxg - npxga) AS gap
        FROM team_matches
    )
)
WHERE rule IS NOT NULL
