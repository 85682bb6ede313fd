SELECT * FROM {usable_events} JOIN lessons USING (lesson_id) WHERE track_id IS NOT NULL AND lesson_no IS NOT NULL
