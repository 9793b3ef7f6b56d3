SELECT t.domain, t.day, t.total_tagloads, coalesce(m.total_mounts, 0) AS total_mounts,
       CASE WHEN t.total_tagloads = 0 THEN NULL ELSE
         CAST(((20000 * coalesce(m.total_mounts, 0) + t.total_tagloads) // (2 * t.total_tagloads)) / 100.0 AS DECIMAL(38, 2))
       END AS mount_rate_percent
FROM (SELECT domain, CAST(event_created_at AS DATE) AS day, count(DISTINCT event_id) AS total_tagloads
      FROM tag_loads WHERE event_created_at IS NOT NULL GROUP BY 1, 2) t
LEFT JOIN (SELECT domain, CAST(event_created_at AS DATE) AS day, count(DISTINCT event_id) AS total_mounts
           FROM mount_rows WHERE domain IS NOT NULL AND event_created_at IS NOT NULL GROUP BY 1, 2) m
  ON t.domain = m.domain AND t.day = m.day
