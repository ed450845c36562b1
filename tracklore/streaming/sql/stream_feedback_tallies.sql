-- uses: feedback_update
SELECT * EXCLUDE (updated_at) FROM feedback_update
