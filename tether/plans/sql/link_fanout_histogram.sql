WITH linkable AS (
  SELECT u.*, p.location FROM app_user u JOIN user_practice p ON u.practice_id = p.id
), vr AS (SELECT row_number() OVER () AS rid, * FROM {vendor_records} v), k AS (
  SELECT v.rid, count(u.id) AS matches FROM vr v LEFT JOIN linkable u
    ON v.firstname IS NOT DISTINCT FROM u.firstname AND v.lastname IS NOT DISTINCT FROM u.lastname
   AND v.practice_location IS NOT DISTINCT FROM u.location AND v.specialty IS NOT DISTINCT FROM u.specialty
  GROUP BY v.rid
)
SELECT matches, count(*) AS vendor_rows FROM k GROUP BY matches
