-- The steps of completed trips with their user.
-- uses: typed_steps
SELECT s.*, user_id, started_at FROM typed_steps s JOIN trips t ON t.id = trip_id WHERE status = 'completed'
