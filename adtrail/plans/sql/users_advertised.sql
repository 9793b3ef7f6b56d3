SELECT count(DISTINCT device_id) AS unique_users_advertised_too FROM product_impressions
