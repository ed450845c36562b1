WITH tallies AS (
    SELECT user_id, segment_id, times_liked::BIGINT - times_disliked AS net_votes,
           times_traversed / nullif(sum(times_traversed) OVER (PARTITION BY user_id), 0) AS traversal_share,
           (sum(net_votes) OVER (PARTITION BY segment_id) - net_votes)::BIGINT AS others_net_votes,
           net_votes + 0.5 * sqrt(coalesce(traversal_share, 0))
               + 0.3 * others_net_votes / (abs(others_net_votes) + 3) AS evidence
    FROM road_segment_preferences
)
SELECT * EXCLUDE (evidence), evidence / (abs(evidence) + 2) AS score FROM tallies
