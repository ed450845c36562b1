WITH calls AS (
    SELECT DISTINCT response_id, kind, CASE WHEN json_valid(body) THEN body -> '$.features[*]' END AS features
    FROM map_responses
    WHERE kind = 'geocode'
       OR kind = 'suggest' AND length(regexp_replace(query_text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) >= 2
), shown AS (
    SELECT response_id, kind, unnest(features) AS feature, generate_subscripts(features, 1)::INT AS result_no
    FROM calls
)
SELECT response_id, result_no, kind, (feature ->> '$.center[0]')::DOUBLE AS lng,
       (feature ->> '$.center[1]')::DOUBLE AS lat, feature ->> '$.place_name' AS place_name
FROM shown
WHERE result_no <= if(kind = 'geocode', 1, 5)
