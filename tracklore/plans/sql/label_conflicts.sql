-- uses: usable_labels
SELECT user_id, line_no, lead(line_no) OVER diary AS next_line_no,
       date_diff('second', lead(start_time) OVER diary, end_time) AS cut_seconds,
       transport_mode IS DISTINCT FROM lead(transport_mode) OVER diary AS mode_differs
FROM usable_labels
WINDOW diary AS (PARTITION BY user_id ORDER BY start_time, line_no)
QUALIFY cut_seconds > 0
