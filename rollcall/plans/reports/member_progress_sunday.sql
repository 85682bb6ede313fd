SELECT * EXCLUDE (week_14) FROM {member_progress:-3}
