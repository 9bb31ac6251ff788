WITH linkable AS (
  SELECT u.*, p.location FROM app_user u JOIN user_practice p ON u.practice_id = p.id
)
SELECT CAST(json_object('active', v.active, 'firstName', v.firstname, 'id', v.id,
                   'lastActiveDate', strftime(v.last_active_date, '%Y-%m-%d'), 'lastName', v.lastname,
                   'practiceLocation', v.practice_location, 'specialty', v.specialty,
                   'userActive', CAST(u.last_active_date AS DATE) > DATE '2017-01-03', 'userId', u.id,
                   'userLastActiveDate', strftime(CAST(u.last_active_date AS DATE), '%Y-%m-%d'),
                   'userTypeClassification', v.user_type_classification) AS VARCHAR) AS json
FROM {vendor_records} v
LEFT JOIN linkable u
  ON v.firstname IS NOT DISTINCT FROM u.firstname AND v.lastname IS NOT DISTINCT FROM u.lastname
 AND v.practice_location IS NOT DISTINCT FROM u.location AND v.specialty IS NOT DISTINCT FROM u.specialty
