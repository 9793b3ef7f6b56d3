, audiences AS (
    SELECT DISTINCT c.campaign_id, i.device_id
    FROM impression_candidates i JOIN current_campaigns c
      ON i.brand_id = c.campaign_brand_id AND i.event_created_at BETWEEN c.campaign_valid_from AND c.campaign_valid_to
    WHERE c.campaign_id IS NOT NULL AND i.device_id IS NOT NULL
),
sizes AS (SELECT campaign_id, count(*) AS devices FROM audiences GROUP BY campaign_id),
pairs AS (
    SELECT a.campaign_id, b.campaign_id AS other_campaign_id, count(*) AS shared_devices
    FROM audiences a JOIN audiences b ON a.device_id = b.device_id AND a.campaign_id <> b.campaign_id
    GROUP BY ALL
)
SELECT p.campaign_id, p.other_campaign_id,
       CAST(row_number() OVER (PARTITION BY p.campaign_id ORDER BY p.shared_devices DESC, p.other_campaign_id) AS INTEGER) AS rank,
       s.devices, o.devices AS other_devices, p.shared_devices
FROM pairs p JOIN sizes s ON s.campaign_id = p.campaign_id JOIN sizes o ON o.campaign_id = p.other_campaign_id
QUALIFY rank <= 5
