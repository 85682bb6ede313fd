-- The usable events of members who name a branch.
SELECT e.*, branch_id FROM {usable_events} e JOIN members USING (user_id) WHERE branch_id IS NOT NULL
