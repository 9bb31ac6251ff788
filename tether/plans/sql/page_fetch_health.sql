SELECT status, count(*) AS responses, count(DISTINCT page) AS pages FROM vendor_page GROUP BY status
