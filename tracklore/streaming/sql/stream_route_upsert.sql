-- uses: frequented_route_upsert
SELECT * EXCLUDE (updated_at) FROM frequented_route_upsert
