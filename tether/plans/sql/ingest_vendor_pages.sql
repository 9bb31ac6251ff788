SELECT page, id, firstname, lastname, practice_location, specialty, user_type_classification, last_active_date, active
FROM {vendor_records} v
