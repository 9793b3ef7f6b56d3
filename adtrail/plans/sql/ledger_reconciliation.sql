SELECT l.file_name, CAST(l.row_count AS BIGINT) AS ledger_rows, coalesce(c.n, 0) AS landing_rows,
       coalesce(c.n, 0) - l.row_count AS difference
FROM ingest_ledger l
LEFT JOIN (SELECT landing_file, count(*) AS n FROM landing_events GROUP BY 1) c ON c.landing_file = l.file_name
WHERE coalesce(c.n, 0) <> l.row_count
