-- uses: driven_steps
WITH own AS (
    SELECT user_id, turn_kind, count(*) AS step_count, count(*) FILTER (turn = turn_kind) AS turn_count
    FROM (SELECT user_id, turn, unnest(['left', 'right', 'u_turn']) AS turn_kind FROM driven_steps)
    GROUP BY ALL
), rates AS (
    SELECT *, turn_count / step_count AS turn_rate,
           (SELECT sum(turn_count) / sum(step_count) FROM own o
            WHERE o.turn_kind = own.turn_kind AND o.user_id != own.user_id) AS others_rate
    FROM own
)
SELECT *, coalesce(turn_rate < others_rate / 2, false) AS avoids FROM rates
