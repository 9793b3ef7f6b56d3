SELECT m.* FROM mount_rows m
WHERE m.source_file_name NOT IN (SELECT file_name FROM ingest_ledger)
  AND NOT EXISTS (SELECT 1 FROM mount_rows s
                  WHERE s.source_file_name IN (SELECT file_name FROM ingest_ledger)
                    AND s.event_id = m.event_id AND s.mount_index = m.mount_index)
