SELECT event_id, product_id, count(*) AS occurrences FROM product_impressions GROUP BY 1, 2 HAVING count(*) > 1
