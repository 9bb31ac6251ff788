WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page DESC) AS rn
  FROM {vendor_records} v WHERE id IS NOT NULL
)
SELECT page, id, firstname, lastname, practice_location, specialty, user_type_classification,
       last_active_date, active, fetched_at
FROM r WHERE rn = 1
