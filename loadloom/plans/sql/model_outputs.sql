-- The rows of `inputs`, which have a unique row_id, with the outputs of the stored models.
WITH RECURSIVE
trees AS MATERIALIZED (
    SELECT row_number() OVER () AS tree, *
    FROM (SELECT NULL::VARCHAR AS owner, nodes FROM global_model
          UNION ALL
          SELECT state_code, unnest(trees) FROM {{named_models}})
),
nodes AS MATERIALIZED (
    SELECT tree, owner, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
    FROM trees
),
cells AS MATERIALIZED (
    UNPIVOT (SELECT row_id, state_code, 0::DOUBLE AS state,
                    COLUMNS('^(hour_of_day|day_of_week|is_weekend|is_holiday_state)$')::DOUBLE,
                    avg_temp_c, temp_change_6h, avg_humidity_pct, COLUMNS('^load_(lag|roll)_')
             FROM inputs)
    ON COLUMNS(* EXCLUDE (row_id, state_code)) INTO NAME feature VALUE cell
),
walk(row_id, tree, node) AS (
    (SELECT row_id, unnest((SELECT list(tree) FROM trees WHERE owner IS NULL)), 0 FROM inputs
     UNION ALL
     SELECT row_id, tree, 0 FROM inputs JOIN trees ON owner = state_code)
    UNION ALL
    SELECT walk.row_id, tree,
           if(coalesce(if(nodes.feature = 'state_code', state_code = category, cell <= threshold),
                       missing_left), left_node, right_node)
    FROM walk
    JOIN nodes USING (tree, node)
    LEFT JOIN cells ON cells.row_id = walk.row_id
                   AND cells.feature = replace(nodes.feature, 'state_code', 'state')
    WHERE nodes.feature IS NOT NULL
),
sums AS (
    SELECT row_id,
           sum(leaf_value) FILTER (owner IS NULL) AS shared,
           sum(leaf_value) FILTER (owner IS NOT NULL) AS own
    FROM walk JOIN nodes USING (tree, node)
    WHERE feature IS NULL
    GROUP BY row_id
)
SELECT inputs.* EXCLUDE (row_id),
       coalesce(shared, 0) AS global_pred,
       if(state_code IN (SELECT state_code FROM {{named_models}} WHERE trees IS NOT NULL),
          coalesce(own, 0), NULL) AS residual_pred,
       global_pred + coalesce(own, 0) AS predicted_load_mw
FROM inputs LEFT JOIN sums USING (row_id)
