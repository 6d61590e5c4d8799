-- Every rule that each distinct roster row breaks.
WITH appearances AS (SELECT DISTINCT * FROM (${finite_rosters}))
SELECT *
FROM (
    SELECT roster_id, match_id, team_id, unnest([
        if(team_id IS NULL OR player_id IS NULL, 'no_id', NULL),
        if(count(player_id) OVER (PARTITION BY match_id, player_id) > 1, 'player_twice', NULL),
        if(h_a IN ('h', 'a'), NULL, 'bad_side'),
        if(try_strptime(trim(date_text), ['%b %d %Y', '%Y-%m-%d']) IS NULL, 'bad_date', NULL),
        if(yellow_card IN (0, 1, 2) AND red_card IN (0, 1), NULL, 'bad_cards'),
        if(
            minutes >= 0 AND goals >= 0 AND own_goals >= 0
                AND shots >= 0 AND key_passes >= 0 AND assists >= 0,
            NULL,
            'bad_count'
        ),
        CASE WHEN
            roster_in <> 0 AND NOT EXISTS (
                SELECT 1 FROM appearances AS other
                WHERE other.roster_id = own.roster_in AND other.roster_out = own.roster_id
                    AND other.match_id = own.match_id AND other.roster_id <> own.roster_id
            )
            OR roster_out <> 0 AND NOT EXISTS (
                SELECT 1 FROM appearances AS other
                WHERE other.roster_id = own.roster_out AND other.roster_in = own.roster_id
                    AND other.match_id = own.match_id AND other.roster_id <> own.roster_id
            )
        THEN 'bad_link' END
    ]) AS rule
    FROM appearances AS own
)
WHERE rule IS NOT NULL
