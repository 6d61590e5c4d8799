-- Every roster row once, with the earliest readable date of its match.
SELECT *, (year(match_date) - (month(match_date) < 8)::INT)::INT AS season
FROM (
    SELECT
        *,
        min(try_strptime(trim(date_text), ['%b %d %Y', '%Y-%m-%d'])::DATE)
            OVER (PARTITION BY match_id) AS match_date
    FROM (SELECT DISTINCT * FROM (${finite_rosters}))
)
