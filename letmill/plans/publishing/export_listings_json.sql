SELECT DISTINCT * REPLACE (coalesce(array_to_string(photos, ';'), '') AS photos) FROM listing_archive
