-- The steps with their road type and kind of turn.
SELECT *, CASE WHEN json_valid(attributes) THEN attributes ->> '$.road_type' END AS road_type,
       CASE WHEN regexp_full_match(maneuver, 'turn_(slight_|sharp_)?left') THEN 'left'
            WHEN regexp_full_match(maneuver, 'turn_(slight_|sharp_)?right') THEN 'right'
            WHEN maneuver = 'u_turn' THEN 'u_turn' END AS turn
FROM route_steps
