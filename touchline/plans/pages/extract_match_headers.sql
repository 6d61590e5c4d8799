-- Date, teams and score of pages in the site's usual markup. Odder markup is tested against an
-- HTML parser.
WITH
fragments AS (
    SELECT
        fetch_id,
        try_cast(string_split(url, '/')[-1] AS BIGINT) AS match_id,
        regexp_extract_all(
            regexp_extract(html, '(?s)<ul class="breadcrumb">(.*?)</ul>', 1),
            '(?s)<li>(.*?)</li>', 1
        )[-1] AS crumb,
        regexp_extract(html, '(?s)<div class="header-wrapper">.*?<span>(.*?)</span>', 1) AS title
    FROM match_pages
    WHERE status = 200 AND regexp_full_match(url, '.*/match/\d+')
),
plain AS (
    SELECT
        *,
        [
            regexp_replace(fragment, '<[^>]*>', '', 'g')
                .replace('&#x27;', '''').replace('&quot;', '"').replace('&amp;', '&')
                .trim(E' \t\r\n')
            FOR fragment IN [crumb] || regexp_extract_all(title, '(?s)<a [^>]*>(.*?)</a>', 1)
        ] AS shown
    FROM fragments
)
SELECT
    fetch_id, match_id,
    shown[1] AS date_text,
    try_strptime(shown[1], ['%b %d %Y', '%Y-%m-%d'])::DATE AS match_date,
    shown[2] AS home_team,
    shown[3] AS away_team,
    try_cast(regexp_extract(title, '</a> (\d+) - (\d+) <a', 1) AS INT) AS home_score,
    try_cast(regexp_extract(title, '</a> (\d+) - (\d+) <a', 2) AS INT) AS away_score
FROM plain
