, payload_profile AS (
  SELECT event_name,
    CASE WHEN event_name = 'TagLoaded' AND (n_mounts > 0 OR n_products > 0 OR n_scalars > 0) THEN 0 ELSE 1 END
      AS is_tagloaded_data_valid,
    CASE WHEN event_name = 'Mounts' AND (n_mounts = 0 OR n_products > 0 OR n_scalars > 0) THEN 0 ELSE 1 END
      AS is_mounts_data_valid,
    CASE WHEN event_name = 'ProductClick' AND (n_min_scalar = 0 OR n_products > 0) THEN 0 ELSE 1 END
      AS is_productclick_data_valid,
    CASE WHEN event_name = 'ProductImpressions' AND (n_products = 0 OR n_image = 0 OR n_other_scalars > 0) THEN 0 ELSE 1 END
      AS is_productimpressions_data_valid
  FROM (
    SELECT event_name,
      count(CASE WHEN json_type(event_data_json, '$.mounts') <> 'NULL' THEN 1 END) AS n_mounts,
      count(CASE WHEN json_type(event_data_json, '$.products') <> 'NULL' THEN 1 END) AS n_products,
      count(CASE WHEN json_type(event_data_json, '$.image_id') <> 'NULL' THEN 1 END) AS n_image,
      greatest(count(CASE WHEN json_type(event_data_json, '$.brand_id') <> 'NULL' THEN 1 END), count(CASE WHEN json_type(event_data_json, '$.click_id') <> 'NULL' THEN 1 END), count(CASE WHEN json_type(event_data_json, '$.image_id') <> 'NULL' THEN 1 END), count(CASE WHEN json_type(event_data_json, '$.product_id') <> 'NULL' THEN 1 END), count(CASE WHEN json_type(event_data_json, '$.product_url') <> 'NULL' THEN 1 END), count(CASE WHEN json_type(event_data_json, '$.product_name') <> 'NULL' THEN 1 END), count(CASE WHEN json_type(event_data_json, '$.product_price') <> 'NULL' THEN 1 END), count(CASE WHEN json_type(event_data_json, '$.product_image_url') <> 'NULL' THEN 1 END)) AS n_scalars,
      least(count(CASE WHEN json_type(event_data_json, '$.brand_id') <> 'NULL' THEN 1 END), count(CASE WHEN json_type(event_data_json, '$.click_id') <> 'NULL' THEN 1 END), count(CASE WHEN json_type(event_data_json, '$.image_id') <> 'NULL' THEN 1 END), count(CASE WHEN json_type(event_data_json, '$.product_id') <> 'NULL' THEN 1 END), count(CASE WHEN json_type(event_data_json, '$.product_url') <> 'NULL' THEN 1 END), count(CASE WHEN json_type(event_data_json, '$.product_name') <> 'NULL' THEN 1 END), count(CASE WHEN json_type(event_data_json, '$.product_price') <> 'NULL' THEN 1 END), count(CASE WHEN json_type(event_data_json, '$.product_image_url') <> 'NULL' THEN 1 END)) AS n_min_scalar,
      greatest(count(CASE WHEN json_type(event_data_json, '$.brand_id') <> 'NULL' THEN 1 END), count(CASE WHEN json_type(event_data_json, '$.click_id') <> 'NULL' THEN 1 END), count(CASE WHEN json_type(event_data_json, '$.product_id') <> 'NULL' THEN 1 END), count(CASE WHEN json_type(event_data_json, '$.product_url') <> 'NULL' THEN 1 END), count(CASE WHEN json_type(event_data_json, '$.product_name') <> 'NULL' THEN 1 END), count(CASE WHEN json_type(event_data_json, '$.product_price') <> 'NULL' THEN 1 END), count(CASE WHEN json_type(event_data_json, '$.product_image_url') <> 'NULL' THEN 1 END)) AS n_other_scalars
    FROM bronze GROUP BY event_name)
), results AS (
  SELECT 'events_full_refresh' AS relation, 'event_id' AS columns, 'not_null' AS test, CAST((SELECT count(*) FROM bronze WHERE event_id IS NULL) AS BIGINT) AS failures, 'error' AS severity
  UNION ALL SELECT 'events_full_refresh' AS relation, 'event_created_at' AS columns, 'not_null' AS test, CAST((SELECT count(*) FROM bronze WHERE event_created_at IS NULL) AS BIGINT) AS failures, 'error' AS severity
  UNION ALL SELECT 'events_full_refresh' AS relation, 'event_name' AS columns, 'not_null' AS test, CAST((SELECT count(*) FROM bronze WHERE event_name IS NULL) AS BIGINT) AS failures, 'error' AS severity
  UNION ALL SELECT 'events_full_refresh' AS relation, 'event_id' AS columns, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT event_id FROM bronze WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures, 'error' AS severity
  UNION ALL SELECT 'events_full_refresh' AS relation, 'event_name' AS columns, 'accepted_values' AS test, CAST((SELECT count(DISTINCT event_name) FROM bronze WHERE event_name IS NOT NULL AND event_name NOT IN ('TagLoaded', 'Mounts', 'ProductImpressions', 'ProductClick')) AS BIGINT) AS failures, 'error' AS severity
  UNION ALL SELECT 'payload_profile' AS relation, 'is_tagloaded_data_valid' AS columns, 'accepted_values' AS test, CAST((SELECT count(DISTINCT is_tagloaded_data_valid) FROM payload_profile WHERE is_tagloaded_data_valid IS NOT NULL AND is_tagloaded_data_valid NOT IN (1)) AS BIGINT) AS failures, 'warn' AS severity
  UNION ALL SELECT 'payload_profile' AS relation, 'is_mounts_data_valid' AS columns, 'accepted_values' AS test, CAST((SELECT count(DISTINCT is_mounts_data_valid) FROM payload_profile WHERE is_mounts_data_valid IS NOT NULL AND is_mounts_data_valid NOT IN (1)) AS BIGINT) AS failures, 'warn' AS severity
  UNION ALL SELECT 'payload_profile' AS relation, 'is_productclick_data_valid' AS columns, 'accepted_values' AS test, CAST((SELECT count(DISTINCT is_productclick_data_valid) FROM payload_profile WHERE is_productclick_data_valid IS NOT NULL AND is_productclick_data_valid NOT IN (1)) AS BIGINT) AS failures, 'warn' AS severity
  UNION ALL SELECT 'payload_profile' AS relation, 'is_productimpressions_data_valid' AS columns, 'accepted_values' AS test, CAST((SELECT count(DISTINCT is_productimpressions_data_valid) FROM payload_profile WHERE is_productimpressions_data_valid IS NOT NULL AND is_productimpressions_data_valid NOT IN (1)) AS BIGINT) AS failures, 'warn' AS severity
  UNION ALL SELECT 'tag_loads' AS relation, 'event_id' AS columns, 'not_null' AS test, CAST((SELECT count(*) FROM tag_loads WHERE event_id IS NULL) AS BIGINT) AS failures, 'error' AS severity
  UNION ALL SELECT 'tag_loads' AS relation, 'event_id' AS columns, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT event_id FROM tag_loads WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures, 'error' AS severity
  UNION ALL SELECT 'mount_rows' AS relation, 'event_id' AS columns, 'not_null' AS test, CAST((SELECT count(*) FROM mount_rows WHERE event_id IS NULL) AS BIGINT) AS failures, 'error' AS severity
  UNION ALL SELECT 'mount_rows' AS relation, 'mount_index' AS columns, 'not_null' AS test, CAST((SELECT count(*) FROM mount_rows WHERE mount_index IS NULL) AS BIGINT) AS failures, 'error' AS severity
  UNION ALL SELECT 'mount_rows' AS relation, 'event_id,mount_index' AS columns, 'unique_combination' AS test, CAST((SELECT count(*) FROM (SELECT event_id,mount_index FROM mount_rows GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS failures, 'error' AS severity
  UNION ALL SELECT 'product_clicks' AS relation, 'event_id' AS columns, 'not_null' AS test, CAST((SELECT count(*) FROM product_clicks WHERE event_id IS NULL) AS BIGINT) AS failures, 'error' AS severity
  UNION ALL SELECT 'product_clicks' AS relation, 'product_id' AS columns, 'not_null' AS test, CAST((SELECT count(*) FROM product_clicks WHERE product_id IS NULL) AS BIGINT) AS failures, 'error' AS severity
  UNION ALL SELECT 'product_clicks' AS relation, 'event_id' AS columns, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT event_id FROM product_clicks WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures, 'error' AS severity
  UNION ALL SELECT 'product_impressions' AS relation, 'event_id' AS columns, 'not_null' AS test, CAST((SELECT count(*) FROM product_impressions WHERE event_id IS NULL) AS BIGINT) AS failures, 'error' AS severity
  UNION ALL SELECT 'product_impressions' AS relation, 'product_id' AS columns, 'not_null' AS test, CAST((SELECT count(*) FROM product_impressions WHERE product_id IS NULL) AS BIGINT) AS failures, 'error' AS severity
  UNION ALL SELECT 'product_impressions' AS relation, 'event_id,product_id' AS columns, 'unique_combination' AS test, CAST((SELECT count(*) FROM (SELECT event_id,product_id FROM product_impressions GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS failures, 'error' AS severity
  UNION ALL SELECT 'typed_products' AS relation, 'product_id' AS columns, 'not_null' AS test, CAST((SELECT count(*) FROM (SELECT id AS product_id FROM product_catalog) WHERE product_id IS NULL) AS BIGINT) AS failures, 'error' AS severity
  UNION ALL SELECT 'typed_products' AS relation, 'product_id' AS columns, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT product_id FROM (SELECT id AS product_id FROM product_catalog) WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures, 'error' AS severity
  UNION ALL SELECT 'current_campaigns' AS relation, 'campaign_id' AS columns, 'not_null' AS test, CAST((SELECT count(*) FROM current_campaigns WHERE campaign_id IS NULL) AS BIGINT) AS failures, 'error' AS severity
  UNION ALL SELECT 'current_campaigns' AS relation, 'campaign_id' AS columns, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT campaign_id FROM current_campaigns WHERE campaign_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures, 'error' AS severity
)
SELECT relation, columns, test, failures, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM results
