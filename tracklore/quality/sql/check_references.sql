-- uses: app_links
WITH parents (parent_table, parent_id) AS (
    SELECT 'app_users', id FROM app_users
    UNION ALL SELECT 'known_places', id FROM known_places
    UNION ALL SELECT 'frequented_routes', id FROM frequented_routes
    UNION ALL SELECT 'trips', id FROM trips
    UNION ALL SELECT 'route_steps', id FROM route_steps
)
SELECT table_name, column_name, row_id, parent_id AS missing_id
FROM app_links ANTI JOIN parents USING (parent_table, parent_id)
