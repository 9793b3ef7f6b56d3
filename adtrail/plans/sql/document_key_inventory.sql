, documents AS (
    SELECT row_number() OVER () AS row_id, * FROM (
        SELECT 'context' AS document, event_name, source_file_name, context AS content FROM bronze WHERE context IS NOT NULL
        UNION ALL
        SELECT 'payload', event_name, source_file_name, event_data_json FROM bronze WHERE event_data_json IS NOT NULL)
),
found AS (
    SELECT DISTINCT d.row_id, d.document, d.event_name, d.source_file_name,
           regexp_replace(replace(regexp_replace(substr(t.fullkey, 2), '\[\d+\]', '[]', 'g'), '"', ''), '^\.', '') AS path,
           CASE t.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'list' WHEN 'VARCHAR' THEN 'text'
                       WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS value_type
    FROM documents d, json_tree(d.content) t
)
SELECT document, event_name, path, value_type, count(DISTINCT row_id) AS event_rows,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM found LEFT JOIN landing_files ON file_name = source_file_name
GROUP BY document, event_name, path, value_type
