-- Route dimension: keys dense by route id, difficulty and type labels by distance.
SELECT row_number() OVER (ORDER BY route_id) AS route_key, route_id, route_code, origin_city, destination_city,
       distance_km, estimated_duration_hours, toll_cost,
       CASE WHEN distance_km < 100 THEN 'Fácil' WHEN distance_km < 300 THEN 'Medio'
            WHEN distance_km IS NOT NULL THEN 'Difícil' END AS difficulty_level,
       CASE WHEN distance_km < 50 THEN 'Urbana' WHEN distance_km < 200 THEN 'Interurbana'
            WHEN distance_km IS NOT NULL THEN 'Rural' END AS route_type
FROM routes
