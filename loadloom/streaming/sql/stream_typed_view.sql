WITH unquoted AS (
    SELECT msg_offset,
           list_transform(keys, lambda k, i: if(i <= 2 OR json_type(document, k) <> 'VARCHAR',
                                                cells[i], NULL)) AS cells
    FROM {{decoded_messages}}
),
texts AS (FROM unquoted)
SELECT * EXCLUDE (cells, numbers, integers) FROM {{typed_cells}}
