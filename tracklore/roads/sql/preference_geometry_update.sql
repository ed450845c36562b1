-- uses: segment_traversal_upsert, road_segment_catalog, drawable_roads
WITH sourced AS (
    SELECT u.user_id, u.segment_id, u.updated_at, p.geometry AS own, m.geometry AS mapped, c.geometry AS planned,
           CASE WHEN len(own) >= 2
                 AND len(own) = len(list_filter(own, lambda v: abs(v.lat) <= 90 AND abs(v.lon) <= 180))
                THEN 'stored' WHEN mapped IS NOT NULL THEN 'map' WHEN planned IS NOT NULL THEN 'steps' ELSE 'none'
           END AS geometry_source
    FROM segment_traversal_upsert u
    LEFT JOIN road_segment_preferences p USING (user_id, segment_id)
    LEFT JOIN drawable_roads m USING (segment_id)
    LEFT JOIN road_segment_catalog c USING (segment_id)
)
SELECT user_id, segment_id,
       CASE geometry_source WHEN 'map' THEN mapped WHEN 'steps' THEN planned ELSE own END AS geometry, geometry_source,
       if(geometry_source IN ('map', 'steps'), TIMESTAMPTZ '2025-02-02 00:00:00+00', updated_at) AS updated_at
FROM sourced
