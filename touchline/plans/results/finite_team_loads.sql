-- Every loaded team row, with nulls for non-finite numbers.
SELECT
    row_id, team_id, kickoff, league, team, h_a, scored, missed, result, wins, draws, loses, pts,
    if(isfinite(xg), xg, NULL) AS xg,
    if(isfinite(xga), xga, NULL) AS xga,
    if(isfinite(npxg), npxg, NULL) AS npxg,
    if(isfinite(npxga), npxga, NULL) AS npxga,
    if(isfinite(npxgd), npxgd, NULL) AS npxgd,
    if(isfinite(xpts), xpts, NULL) AS xpts,
    if(isfinite(deep), deep, NULL) AS deep,
    if(isfinite(deep_allowed), deep_allowed, NULL) AS deep_allowed,
    if(isfinite(ppda_att), ppda_att, NULL) AS ppda_att,
    if(isfinite(ppda_def), ppda_def, NULL) AS ppda_def,
    if(isfinite(ppda_allowed_att), ppda_allowed_att, NULL) AS ppda_allowed_att,
    if(isfinite(ppda_allowed_def), ppda_allowed_def, NULL) AS ppda_allowed_def
FROM team_matches
