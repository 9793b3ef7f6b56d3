SELECT campaign_id, count(*) AS occurrences FROM current_campaigns WHERE campaign_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
