-- uses: app_links
WITH RECURSIVE affected (table_name, row_id, action) AS (
    SELECT 'app_users', id, 'deleted' FROM app_users WHERE auth_uid IS NULL
    UNION
    SELECT l.table_name, l.row_id, if(l.table_name = 'trips' AND column_name != 'user_id', 'unlinked', 'deleted')
    FROM affected a JOIN app_links l ON l.parent_table = a.table_name AND l.parent_id = a.row_id
    WHERE a.action = 'deleted'
)
SELECT table_name, row_id, min(action) AS action FROM affected GROUP BY ALL
