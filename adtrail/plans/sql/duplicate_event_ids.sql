SELECT event_id, count(*) AS occurrences FROM bronze WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
