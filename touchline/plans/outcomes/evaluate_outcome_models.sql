-- Accuracy, loss and the commonest label's share.
SELECT
    model, league, season,
    count(*) AS n_rows,
    avg((predicted = label)::INT) AS accuracy,
    avg(log_sum - z[label + 1]) AS cross_entropy,
    list_max(map_values(histogram(label))) / count(*) AS majority_share
FROM (${outcome_logits})
WHERE label IS NOT NULL
GROUP BY model, league, season
