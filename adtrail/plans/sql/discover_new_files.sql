SELECT file_name, arrived_at FROM landing_files f
WHERE NOT EXISTS (SELECT 1 FROM ingest_ledger l WHERE l.file_name = f.file_name)
