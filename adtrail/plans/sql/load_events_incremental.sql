SELECT b.* FROM bronze b
WHERE b.source_file_name NOT IN (SELECT file_name FROM ingest_ledger)
  AND (b.event_id IS NULL OR b.event_id NOT IN (
        SELECT event_id FROM bronze WHERE event_id IS NOT NULL
          AND source_file_name IN (SELECT file_name FROM ingest_ledger)))
