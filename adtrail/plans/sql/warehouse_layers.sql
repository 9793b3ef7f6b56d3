-- Bronze and silver layers over the input tables, in DuckDB SQL, as common
-- table expressions that each reference query appends its SELECT to.
-- Python-literal documents are rewritten to JSON token by token: quoted
-- strings are re-quoted, and None/True/False outside strings become
-- null/true/false; a document that is still not JSON rejects its file.
WITH docs AS (
    SELECT landing_file, event_created_at, event_name, sdk_version, event_context, event_data,
           CASE WHEN event_context IS NULL THEN NULL WHEN json_valid(event_context) THEN event_context ELSE
             array_to_string(list_transform(
               regexp_extract_all(event_context, $tok$'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[^'"]+$tok$),
               lambda t: CASE WHEN left(t, 1) = '''' THEN '"' || replace(replace(substr(t, 2, length(t) - 2), '\''', ''''), '"', '\"') || '"'
                              WHEN left(t, 1) = '"' THEN t
                              ELSE regexp_replace(regexp_replace(regexp_replace(t, '\bNone\b', 'null', 'g'), '\bTrue\b', 'true', 'g'), '\bFalse\b', 'false', 'g') END), '')
           END AS ctx_json,
           CASE WHEN event_data IS NULL THEN NULL WHEN json_valid(event_data) THEN event_data ELSE
             array_to_string(list_transform(
               regexp_extract_all(event_data, $tok$'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[^'"]+$tok$),
               lambda t: CASE WHEN left(t, 1) = '''' THEN '"' || replace(replace(substr(t, 2, length(t) - 2), '\''', ''''), '"', '\"') || '"'
                              WHEN left(t, 1) = '"' THEN t
                              ELSE regexp_replace(regexp_replace(regexp_replace(t, '\bNone\b', 'null', 'g'), '\bTrue\b', 'true', 'g'), '\bFalse\b', 'false', 'g') END), '')
           END AS data_json
    FROM landing_events
),
parsed AS (
    SELECT *, (event_context IS NULL OR json_valid(ctx_json)) AND (event_data IS NULL OR json_valid(data_json)) AS ok
    FROM docs
),
accepted AS (
    SELECT * FROM parsed
    WHERE landing_file NOT IN (SELECT landing_file FROM parsed WHERE NOT ok)
),
bronze AS (
    SELECT event_created_at, event_name,
           trim(ctx_json ->> '$.eid', ' ') AS event_id,
           trim(ctx_json ->> '$.publisher_id', ' ') AS publisher_id,
           trim(ctx_json ->> '$.domain', ' ') AS domain,
           trim(ctx_json ->> '$.url', ' ') AS url,
           trim(ctx_json ->> '$.did', ' ') AS device_id,
           trim(ctx_json ->> '$.ua', ' ') AS user_agent,
           trim(ctx_json ->> '$.pvid', ' ') AS page_view_id,
           data_json AS event_data_json, ctx_json AS context, landing_file AS source_file_name
    FROM accepted
),
tag_loads AS (
    SELECT event_created_at, event_id, publisher_id, domain, url, device_id, user_agent, page_view_id, event_data_json
    FROM bronze WHERE event_name = 'TagLoaded'
),
mount_elements AS (
    SELECT b.*, unnest(json_extract(event_data_json, '$.mounts[*]')) AS m
    FROM bronze b
    WHERE event_name = 'Mounts' AND json_type(event_data_json, '$.mounts') = 'ARRAY'
),
mount_rows AS (
    SELECT event_created_at, event_id, publisher_id, domain, url, device_id, user_agent, page_view_id,
           event_data_json, source_file_name,
           trim(coalesce(m ->> '$.image_id', ''), ' ') AS image_id,
           CAST(CAST(trim(m ->> '$.mount_index', ' ') AS DECIMAL(38, 10)) AS INTEGER) AS mount_index
    FROM mount_elements
),
catalog_pairs AS (
    SELECT DISTINCT id AS cat_product_id, brand_id AS cat_brand_id
    FROM product_catalog WHERE id IS NOT NULL AND brand_id IS NOT NULL
),
click_fields AS (
    SELECT event_created_at, event_id, publisher_id, domain, url, device_id, user_agent, page_view_id, event_data_json,
           event_data_json ->> '$.brand_id' AS brand_id,
           event_data_json ->> '$.click_id' AS click_id,
           event_data_json ->> '$.image_id' AS image_id,
           event_data_json ->> '$.product_id' AS product_id,
           event_data_json ->> '$.product_url' AS product_url,
           event_data_json ->> '$.product_name' AS product_name,
           CAST(trim(event_data_json ->> '$.product_price', ' ') AS DOUBLE) AS product_price,
           event_data_json ->> '$.product_image_url' AS product_image_url
    FROM bronze WHERE event_name = 'ProductClick'
),
product_clicks AS (
    SELECT c.*, p.id IS NOT NULL AS is_product_in_dim
    FROM click_fields c
    LEFT JOIN (SELECT id, brand_id FROM product_catalog WHERE id IS NOT NULL AND brand_id IS NOT NULL) p
      ON c.product_id = p.id AND c.brand_id = p.brand_id
),
impression_elements AS (
    SELECT b.*, event_data_json ->> '$.image_id' AS image_id,
           unnest(json_extract(event_data_json, '$.products[*]')) AS e
    FROM bronze b
    WHERE event_name = 'ProductImpressions' AND json_type(event_data_json, '$.products') = 'ARRAY'
),
impression_candidates AS (
    SELECT event_created_at, event_id, publisher_id, domain, url, device_id, user_agent, page_view_id, image_id,
           e ->> '$.product_id' AS product_id,
           e ->> '$.brand_id' AS brand_id,
           e ->> '$.product_url' AS product_url,
           e ->> '$.product_name' AS product_name,
           CAST(trim(e ->> '$.product_price', ' ') AS DOUBLE) AS product_price,
           e ->> '$.product_image_url' AS product_image_url
    FROM impression_elements
),
impression_latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id, product_id
            ORDER BY event_created_at DESC NULLS FIRST, publisher_id DESC NULLS LAST, domain DESC NULLS LAST,
                     url DESC NULLS LAST, device_id DESC NULLS LAST, user_agent DESC NULLS LAST,
                     page_view_id DESC NULLS LAST, image_id DESC NULLS LAST, brand_id DESC NULLS LAST,
                     product_url DESC NULLS LAST, product_name DESC NULLS LAST, product_price DESC NULLS LAST,
                     product_image_url DESC NULLS LAST) AS rn
        FROM impression_candidates) WHERE rn = 1
),
product_impressions AS (
    SELECT md5(coalesce(i.event_id, '_dbt_utils_surrogate_key_null_') || '-' ||
               coalesce(i.product_id, '_dbt_utils_surrogate_key_null_')) AS impression_surrogate_key,
           i.event_id, i.publisher_id, i.domain, i.url, i.device_id, i.user_agent, i.page_view_id, i.image_id,
           i.product_id, i.brand_id, i.product_url, i.product_name, i.product_price, i.product_image_url,
           CAST(cp.cat_product_id IS NOT NULL AS INTEGER) AS is_product_brand_in_dim, i.event_created_at
    FROM impression_latest i
    LEFT JOIN catalog_pairs cp ON i.product_id = cp.cat_product_id AND i.brand_id = cp.cat_brand_id
),
current_campaigns AS (
    SELECT id AS campaign_id, name AS campaign_name, brand_id AS campaign_brand_id,
           valid_from AS campaign_valid_from, valid_to AS campaign_valid_to
    FROM campaign_versions WHERE current_record IS TRUE
)
