-- Status code and JSON body per distinct request of the three endpoints.
WITH requests AS (
    SELECT DISTINCT ON (event_id) event_id, endpoint, payload, event_time, received_at
    FROM fleet_requests
    
    ORDER BY event_id
), unwrapped AS (
    SELECT event_id, endpoint, event_time, received_at,
           CASE WHEN coalesce(try(json_type(payload)) = 'OBJECT' AND try(json_exists(payload, '$.body')), false)
                THEN CASE WHEN try(json_type(payload, '$.body')) = 'VARCHAR' THEN try(payload ->> '$.body')
                          ELSE CAST(try(json_extract(payload, '$.body')) AS VARCHAR) END
                ELSE payload END AS request
    FROM requests
), checked AS (
    SELECT *, coalesce(try(json_type(request)) = 'OBJECT', false) AS parse_ok
    FROM unwrapped
), parsed AS (
    SELECT event_id, endpoint, event_time, parse_ok,
           CASE WHEN parse_ok AND try(json_type(request, '$.delivery_id')) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN try(request ->> '$.delivery_id') END AS delivery_id,
           CASE WHEN parse_ok AND try(json_type(request, '$.vehicle_id')) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN try(request ->> '$.vehicle_id') END AS vehicle_id,
           CASE WHEN parse_ok AND try(json_type(request, '$.route_id')) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN try(request ->> '$.route_id') END AS route_id,
           CASE WHEN parse_ok AND try(json_type(request, '$.driver_id')) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN try(request ->> '$.driver_id') END AS driver_id,
           CASE WHEN parse_ok AND try(json_type(request, '$.tracking_number')) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN try(request ->> '$.tracking_number') END AS tracking_number,
           CASE WHEN parse_ok AND try(json_type(request, '$.current_location.lat')) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN try(request ->> '$.current_location.lat')::DOUBLE END AS loc_lat,
           CASE WHEN parse_ok AND try(json_type(request, '$.current_location.lon')) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN try(request ->> '$.current_location.lon')::DOUBLE END AS loc_lon,
           CASE WHEN parse_ok AND try(json_type(request, '$.destination.lat')) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN try(request ->> '$.destination.lat')::DOUBLE END AS dest_lat,
           CASE WHEN parse_ok AND try(json_type(request, '$.destination.lon')) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN try(request ->> '$.destination.lon')::DOUBLE END AS dest_lon,
           CASE WHEN parse_ok AND try(json_type(request, '$.current_speed_kmh')) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN try(request ->> '$.current_speed_kmh')::DOUBLE END AS current_speed_kmh,
           coalesce(parse_ok AND try(json_exists(request, '$.current_speed_kmh')), false) AS has_speed,
           coalesce(event_time, received_at) AS event_ts
    FROM checked
), validated AS (
    SELECT *,
           CASE WHEN NOT parse_ok THEN 'the request is no JSON object'
                WHEN endpoint NOT IN ('verify', 'eta', 'deviation') THEN 'no such endpoint'
                ELSE 'missing: ' || nullif(concat_ws(', ',
                    CASE WHEN endpoint = 'verify' AND coalesce(delivery_id, '') = '' THEN 'delivery_id' END,
                    CASE WHEN endpoint <> 'verify' AND coalesce(vehicle_id, '') = '' THEN 'vehicle_id' END,
                    CASE WHEN endpoint <> 'verify' AND (loc_lat IS NULL OR loc_lon IS NULL) THEN 'current_location' END,
                    CASE WHEN endpoint = 'eta' AND (dest_lat IS NULL OR dest_lon IS NULL) THEN 'destination' END,
                    CASE WHEN endpoint = 'deviation' AND coalesce(route_id, '') = '' THEN 'route_id' END), '')
           END AS error
    FROM parsed
), current_status AS (
    SELECT delivery_id AS status_id, tracking_number AS stored_tracking, status, delivered_datetime
    FROM (
        SELECT *, row_number() OVER (PARTITION BY delivery_id
                                     ORDER BY coalesce(event_time, received_at) DESC, event_id DESC) AS rn
        FROM delivery_updates
        WHERE delivery_id <> ''
    )
    WHERE rn = 1
), deviations AS (
    SELECT v.*,
           CASE WHEN v.error IS NULL THEN list_min(list_transform(w.waypoints, lambda x:
               111 * sqrt((x.lat - v.loc_lat) * (x.lat - v.loc_lat) + (x.lon - v.loc_lon) * (x.lon - v.loc_lon)))) END AS dist
    FROM (SELECT * FROM validated WHERE endpoint = 'deviation') v
    LEFT JOIN route_waypoints w ON v.route_id = w.route_id
), coded AS (
    SELECT *, CASE WHEN error IS NOT NULL THEN 400 WHEN dist IS NULL THEN 404 ELSE 200 END AS status_code
    FROM deviations
), verified AS (
    SELECT v.event_id, v.endpoint,
           CASE WHEN v.error IS NOT NULL THEN 400 WHEN s.status_id IS NULL THEN 404 ELSE 200 END AS status_code,
           v.error, v.delivery_id, s.stored_tracking, s.status, s.delivered_datetime
    FROM validated v
    LEFT JOIN current_status s ON v.delivery_id = s.status_id
    WHERE v.endpoint = 'verify'
), etas AS (
    SELECT event_id, endpoint, error, vehicle_id, event_ts,
           111 * sqrt((dest_lat - loc_lat) * (dest_lat - loc_lat) + (dest_lon - loc_lon) * (dest_lon - loc_lon)) AS km,
           coalesce(current_speed_kmh, 60.0) AS speed
    FROM validated
    WHERE endpoint = 'eta'
)
SELECT event_id, endpoint, status_code,
       CASE WHEN status_code = 200 THEN json_object(
                'delivery_id', delivery_id, 'tracking_number', stored_tracking, 'is_completed', coalesce(status = 'delivered', false),
                'status', status, 'delivered_datetime', coalesce(strftime(timezone('UTC', delivered_datetime), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00', ''))::VARCHAR
            WHEN status_code = 404 THEN json_object('error', 'no status is stored for this delivery', 'delivery_id', delivery_id)::VARCHAR
            ELSE json_object('error', error)::VARCHAR END AS body
FROM verified
UNION ALL
SELECT event_id, endpoint, CASE WHEN error IS NULL THEN 200 ELSE 400 END,
       CASE WHEN error IS NULL THEN json_object(
                'vehicle_id', vehicle_id, 'distance_remaining_km', round_even(km * 100, 0) / 100,
                'eta', CASE WHEN speed > 0
                            THEN strftime(timezone('UTC', event_ts + to_microseconds(CAST(round_even(km / speed * 3600000000.0, 0) AS BIGINT))), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00'
                            ELSE 'No disponible' END,
                'estimated_minutes', CASE WHEN speed > 0 THEN CAST(round_even(km / speed * 60, 0) AS INTEGER) END)::VARCHAR
            ELSE json_object('error', error)::VARCHAR END
FROM etas
UNION ALL
SELECT event_id, endpoint, status_code,
       CASE WHEN status_code = 200 THEN json_object(
                'vehicle_id', vehicle_id, 'is_deviated', dist > 5, 'deviation_km', round_even(dist * 100, 0) / 100,
                'alert_sent', dist > 5, 'threshold_km', 5.0::DOUBLE)::VARCHAR
            WHEN status_code = 404 THEN json_object('error', 'no waypoints are stored for this route')::VARCHAR
            ELSE json_object('error', error)::VARCHAR END
FROM coded
