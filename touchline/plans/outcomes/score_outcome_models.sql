-- The softmax of the logits.
SELECT
    model, team_id, kickoff,
    exp(z[1] - log_sum) AS p_loss, exp(z[2] - log_sum) AS p_draw, exp(z[3] - log_sum) AS p_win,
    predicted, label
FROM (${outcome_logits})
