"""Writers: the vendor_user table, JSON Lines exports and the vendor_record upsert target."""
