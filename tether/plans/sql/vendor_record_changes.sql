WITH g AS (
  SELECT id,
         count(DISTINCT {'a': firstname, 'b': lastname, 'c': practice_location, 'd': specialty,
                         'e': user_type_classification, 'f': last_active_date}) AS versions,
         count(DISTINCT {'x': firstname}) AS n1, count(DISTINCT {'x': lastname}) AS n2,
         count(DISTINCT {'x': practice_location}) AS n3, count(DISTINCT {'x': specialty}) AS n4,
         count(DISTINCT {'x': user_type_classification}) AS n5, count(DISTINCT {'x': last_active_date}) AS n6
  FROM {vendor_records} v WHERE id IS NOT NULL GROUP BY id
)
SELECT id, versions,
       concat_ws(',', CASE WHEN n1 > 1 THEN 'firstname' END, CASE WHEN n2 > 1 THEN 'lastname' END,
                 CASE WHEN n3 > 1 THEN 'practice_location' END, CASE WHEN n4 > 1 THEN 'specialty' END,
                 CASE WHEN n5 > 1 THEN 'user_type_classification' END, CASE WHEN n6 > 1 THEN 'last_active_date' END)
         AS changed_fields
FROM g WHERE versions >= 2
