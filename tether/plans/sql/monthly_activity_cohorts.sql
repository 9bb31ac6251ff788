SELECT 'user' AS side, CAST(date_trunc('month', last_active_date) AS DATE) AS month, count(*) AS records
FROM app_user WHERE last_active_date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'vendor', CAST(date_trunc('month', last_active_date) AS DATE), count(*) FROM {vendor_records} v GROUP BY 2
