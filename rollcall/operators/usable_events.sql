SELECT * FROM {dated_events} WHERE user_id IS NOT NULL AND day <= {run_date}
