-- The last entry of the last page that lists each dated match.
SELECT * EXCLUDE (page_season, entry_no)
FROM (${extract_team_histories})
WHERE kickoff IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY team_id, kickoff ORDER BY fetch_id DESC, entry_no DESC) = 1
