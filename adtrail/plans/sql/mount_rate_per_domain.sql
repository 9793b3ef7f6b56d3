SELECT t.domain, t.total_tagloads, coalesce(m.total_mounts, 0) AS total_mounts,
       CASE WHEN t.total_tagloads = 0 THEN NULL ELSE
         CAST(((20000 * coalesce(m.total_mounts, 0) + t.total_tagloads) // (2 * t.total_tagloads)) / 100.0 AS DECIMAL(38, 2))
       END AS mount_rate_percent
FROM (SELECT domain, count(DISTINCT event_id) AS total_tagloads FROM tag_loads GROUP BY domain) t
LEFT JOIN (SELECT domain, count(DISTINCT event_id) AS total_mounts FROM mount_rows
           WHERE domain IS NOT NULL GROUP BY domain) m ON t.domain = m.domain
