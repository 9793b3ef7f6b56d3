SELECT event_id, count(DISTINCT source_file_name) AS files, count(*) AS copies,
       min(source_file_name) AS first_file, max(source_file_name) AS last_file
FROM bronze WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(DISTINCT source_file_name) >= 2
