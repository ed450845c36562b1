-- The completed trips with their settled places.
-- uses: match_places
SELECT m.*, started_at, ended_at FROM match_places m JOIN trips ON id = trip_id WHERE status = 'completed'
