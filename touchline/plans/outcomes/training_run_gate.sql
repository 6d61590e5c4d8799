-- The last epoch of every run, judged by its accuracies.
SELECT
    run_id,
    epoch AS last_epoch,
    (count(*) OVER (PARTITION BY run_id))::INT AS n_epochs,
    train_acc, test_acc,
    coalesce(train_acc > 0.3 AND train_acc <= 1 AND test_acc > 0.3 AND test_acc <= 1, FALSE)
        AS passed
FROM (${epoch_metrics})
QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)
