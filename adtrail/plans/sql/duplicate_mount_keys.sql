SELECT event_id, mount_index, count(*) AS occurrences FROM mount_rows GROUP BY 1, 2 HAVING count(*) > 1
