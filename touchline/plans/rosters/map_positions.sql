-- The position group of every appearance.
SELECT
    roster_id, position, base_position,
    coalesce(
        macro_position,
        (SELECT macro_position FROM position_codes WHERE abbreviation = 'Default')
    ) AS macro_position
FROM (
    SELECT DISTINCT
        roster_id, position,
        if(right(position, 1) IN ('R', 'L'), left(position, -1), position) AS base_position
    FROM rosters
)
LEFT JOIN position_codes ON abbreviation = base_position
