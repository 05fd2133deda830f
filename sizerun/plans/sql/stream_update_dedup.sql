-- Each on-time record once.
SELECT * EXCLUDE (update_id) FROM on_time_updates
