-- Every non-blank line after the header of a track or diary file, split into fields.
WITH files AS (
    SELECT file_path, regexp_full_match(file_path, '[^/]+/labels\.txt') AS is_diary,
           regexp_split_to_array(file_text, '\r?\n') AS lines
    FROM raw_files
    WHERE regexp_full_match(file_path, '[^/]+/(labels\.txt|Trajectory/[^/]*\.plt)')
), lines AS (
    SELECT file_path, is_diary, unnest(lines) AS line_text,
           generate_subscripts(lines, 1) - if(is_diary, 2, 7) AS line_no
    FROM files
)
SELECT *, split_part(file_path, '/', 1) AS user_id, string_split(line_text, if(is_diary, chr(9), ',')) AS f
FROM lines
WHERE line_no >= 0 AND NOT regexp_full_match(line_text, '[\s\p{Z}]*')
