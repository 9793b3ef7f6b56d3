, versions AS (
  SELECT row_number() OVER () AS version, *,
         CAST(CAST(trim(cpc_rate, ' ') AS DECIMAL(38, 10)) AS DECIMAL(10, 4)) AS cpc,
         CAST(CAST(trim(cpm_rate, ' ') AS DECIMAL(38, 10)) AS DECIMAL(10, 4)) AS cpm
  FROM campaign_versions
), clicked AS (
  SELECT version, count(DISTINCT click_id) AS n
  FROM versions v JOIN product_clicks f ON f.brand_id = v.brand_id AND f.event_created_at BETWEEN v.valid_from AND v.valid_to
  GROUP BY version
), shown AS (
  SELECT version, count(product_id) AS n
  FROM versions v JOIN product_impressions f ON f.brand_id = v.brand_id AND f.event_created_at BETWEEN v.valid_from AND v.valid_to
  GROUP BY version
)
SELECT v.id AS campaign_id, v.valid_from, v.valid_to, coalesce(c.n, 0) AS clicks, coalesce(s.n, 0) AS impressions,
       CAST(coalesce(c.n, 0) * CAST(v.cpc AS DECIMAL(18, 4)) AS DECIMAL(38, 4)) AS click_cost,
       CAST(coalesce(s.n, 0) * CAST(v.cpm AS DECIMAL(18, 4)) * 0.001 AS DECIMAL(38, 7)) AS impression_cost
FROM versions v LEFT JOIN clicked c USING (version) LEFT JOIN shown s USING (version)
