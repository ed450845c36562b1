-- Raw lines with their times and, where they are malformed, the reason.
-- uses: raw_lines
WITH texts AS (
    SELECT *, if(is_diary, f[1], f[6] || ' ' || f[7]) AS first_text,
           if(is_diary, '\d{4}(/\d\d/|-\d\d-)', '\d{4}-\d\d-') || '\d\d \d\d:\d\d:\d\d' AS shape
    FROM raw_lines
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(first_text, shape)
                THEN try_strptime(replace(first_text, '/', '-'), '%Y-%m-%d %H:%M:%S') END AS first_time,
           CASE WHEN regexp_full_match(f[2], shape)
                THEN try_strptime(replace(f[2], '/', '-'), '%Y-%m-%d %H:%M:%S') END AS end_time
    FROM texts
)
SELECT *,
       CASE WHEN len(f) != if(is_diary, 3, 7) THEN 'field_count'
            WHEN NOT is_diary AND NOT regexp_full_match(
                f[1] || ',' || f[2] || ',' || f[4] || ',', '(([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?,){3}'
            ) THEN 'bad_number'
            WHEN first_time IS NULL OR is_diary AND f[2] != '' AND end_time IS NULL THEN 'bad_time'
       END AS reason
FROM timed
