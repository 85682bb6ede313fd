SELECT * FROM {countable_events} WHERE day BETWEEN {run_date} - 105 AND {run_date}
