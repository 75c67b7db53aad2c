-- Every distinct log row with its rule score.
WITH {scored_events}
SELECT * FROM scored ORDER BY log_id, timestamp
