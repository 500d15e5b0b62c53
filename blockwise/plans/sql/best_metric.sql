-- Best accuracy per experiment and day.
SELECT experiment_id, run_day, max(accuracy) AS best_accuracy, count(*) AS n_scores FROM model_scores GROUP BY ALL
