SELECT id AS campaign_id, name AS campaign_name, brand_id AS campaign_brand_id, product_type AS campaign_product_type,
       CAST(CAST(trim(cpc_rate, ' ') AS DECIMAL(38, 10)) AS DECIMAL(10, 4)) AS campaign_cpc_rate,
       CAST(CAST(trim(cpm_rate, ' ') AS DECIMAL(38, 10)) AS DECIMAL(10, 4)) AS campaign_cpm_rate,
       CAST(CAST(trim(cpa_percentage, ' ') AS DECIMAL(38, 10)) AS DECIMAL(5, 4)) AS campaign_cpa_percentage,
       company_name AS campaign_company_name, company_domain AS campaign_company_domain,
       created_at AS campaign_created_at, valid_from AS campaign_valid_from, valid_to AS campaign_valid_to,
       current_record AS campaign_current_record
FROM campaign_versions WHERE current_record IS TRUE
