SELECT p.id, coalesce(dest_label, p.label) AS label, p.created_at,
       if(t.id IS NULL, p.updated_at, TIMESTAMPTZ '2025-02-01 00:00:00+00') AS updated_at,
       coalesce(dest_label != p.label, false) AS label_changed
FROM known_places p LEFT JOIN trips t ON t.dest_place_id = p.id AND t.user_id = p.user_id AND dest_label != ''
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY t.created_at DESC, t.id DESC) = 1
