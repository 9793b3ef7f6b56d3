SELECT event_id, count(*) AS occurrences FROM tag_loads WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
