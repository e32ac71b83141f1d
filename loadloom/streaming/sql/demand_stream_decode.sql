WITH objects AS (
    SELECT *, if(try(json_type(payload)) = 'OBJECT', payload, NULL) AS document FROM demand_messages
),
readings AS (
    SELECT *, json_extract_string(document, 'timestamp') AS timestamp_utc,
           try_cast(json_extract(document, 'demand_mw')::VARCHAR AS DOUBLE) AS demand,
           try_cast(json_extract(document, 'renewable_share')::VARCHAR AS DOUBLE) AS renewable
    FROM objects
)
SELECT msg_offset, document IS NOT NULL AS is_object,
       json_extract_string(document, 'state') AS state_name, event_time,
       if(isfinite(demand), demand, NULL) AS demand_mw,
       if(isfinite(renewable), renewable, NULL) AS renewable_share
FROM {{timed_readings}}
