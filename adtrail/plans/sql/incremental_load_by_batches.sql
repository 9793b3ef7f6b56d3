SELECT b.* FROM bronze b
WHERE b.event_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM bronze e WHERE e.event_id = b.event_id
                  AND CAST(e.source_file_name AS BLOB) < CAST(b.source_file_name AS BLOB))
