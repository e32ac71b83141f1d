WITH objects AS (
    SELECT *, if(try(json_type(payload)) = 'OBJECT', payload, NULL) AS document FROM load_messages
),
texts AS (
    SELECT *, list_transform(keys, lambda k: json_extract_string(document, k)) AS cells
    FROM (SELECT *, {{wire_keys}} AS keys FROM objects)
),
readings AS {{typed_cells}}
FROM {{timed_readings}}
