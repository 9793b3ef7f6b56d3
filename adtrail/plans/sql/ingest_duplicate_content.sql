, current AS (
  SELECT landing_file, count(*) AS n,
         CAST(sum(CAST('0x' || substr(md5(concat_ws(chr(9), coalesce(strftime(event_created_at, '%Y-%m-%d %H:%M:%S.%f'), '\N'),
                coalesce(event_name, '\N'), coalesce(event_context, '\N'), coalesce(event_data, '\N'),
                coalesce(sdk_version, '\N'))), 1, 15) AS BIGINT)) AS VARCHAR) AS hash
  FROM landing_events GROUP BY landing_file
)
SELECT * FROM (
  SELECT l.file_name, CAST(l.row_count AS BIGINT) AS loaded_rows, coalesce(c.n, 0) AS current_rows,
         coalesce(c.hash, '0') <> h.content_hash AS content_changed
  FROM ingest_ledger l
  LEFT JOIN current c ON c.landing_file = l.file_name
  LEFT JOIN loaded_file_hashes h ON h.file_name = l.file_name
  WHERE l.file_name IN (SELECT file_name FROM landing_files))
WHERE loaded_rows <> current_rows OR content_changed
