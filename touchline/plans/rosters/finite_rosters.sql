-- Every roster row, with nulls for non-finite numbers.
SELECT * REPLACE (
    if(isfinite(xg), xg, NULL) AS xg,
    if(isfinite(xa), xa, NULL) AS xa,
    if(isfinite(xg_chain), xg_chain, NULL) AS xg_chain,
    if(isfinite(xg_buildup), xg_buildup, NULL) AS xg_buildup
)
FROM rosters
