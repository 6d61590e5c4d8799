-- Once all announcements have arrived, the forecasts are those of the batch job.
SELECT * FROM (${predict_fixtures})
