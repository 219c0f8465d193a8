SELECT * EXCLUDE (loaded_at) FROM stored_feed
