WITH seed AS {{warmup_rows}}, arrivals AS {{placed_messages}}
FROM {{arrival_features}}
