SELECT id, count(*) AS occurrences, count(DISTINCT page) AS pages,
       count(DISTINCT (firstname, lastname, practice_location, specialty, user_type_classification, last_active_date)) AS versions
FROM {vendor_records} v WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
