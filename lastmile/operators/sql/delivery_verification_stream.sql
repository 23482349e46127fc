-- Answers to distinct verify requests from the current delivery status.
WITH requests AS (
    SELECT DISTINCT ON (event_id) event_id, endpoint, payload, event_time, received_at
    FROM fleet_requests
    WHERE endpoint = 'verify'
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
)
SELECT v.event_id, v.delivery_id,
       CASE WHEN v.error IS NOT NULL THEN 400 WHEN s.status_id IS NULL THEN 404 ELSE 200 END AS status_code,
       CASE WHEN v.error IS NULL AND s.status_id IS NOT NULL THEN s.stored_tracking END AS tracking_number,
       CASE WHEN v.error IS NULL AND s.status_id IS NOT NULL THEN s.status END AS status,
       CASE WHEN v.error IS NULL AND s.status_id IS NOT NULL THEN s.delivered_datetime END AS delivered_datetime,
       CASE WHEN v.error IS NULL AND s.status_id IS NOT NULL THEN coalesce(s.status = 'delivered', false) END AS is_completed
FROM validated v
LEFT JOIN current_status s ON v.delivery_id = s.status_id
