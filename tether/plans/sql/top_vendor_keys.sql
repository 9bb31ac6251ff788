WITH c AS (
  SELECT firstname, lastname, practice_location, specialty, count(*) AS vendor_rows, min(id) AS min_id
  FROM {vendor_records} v GROUP BY firstname, lastname, practice_location, specialty
)
SELECT CAST(row_number() OVER (ORDER BY vendor_rows DESC, min_id ASC NULLS LAST, firstname ASC NULLS FIRST, lastname ASC NULLS FIRST, practice_location ASC NULLS FIRST, specialty ASC NULLS FIRST) AS INTEGER) AS rank,
       firstname, lastname, practice_location, specialty, vendor_rows, min_id
FROM c ORDER BY vendor_rows DESC, min_id ASC NULLS LAST, firstname ASC NULLS FIRST, lastname ASC NULLS FIRST,
         practice_location ASC NULLS FIRST, specialty ASC NULLS FIRST LIMIT 20
