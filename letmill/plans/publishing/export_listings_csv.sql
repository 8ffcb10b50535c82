SELECT DISTINCT * REPLACE (
    nullif(array_to_string(photos, ';'), '') AS photos,
    nullif(source, '') AS source,
    nullif(id, '') AS id,
    nullif(title, '') AS title,
    nullif(status, '') AS status,
    nullif(url, '') AS url,
    nullif(propertytype, '') AS propertytype,
    nullif(description, '') AS description,
    nullif(street, '') AS street,
    nullif(streetnr, '') AS streetnr,
    nullif(zipcode, '') AS zipcode,
    nullif(city, '') AS city,
    nullif(construction_type, '') AS construction_type,
    nullif(furnishedstate, '') AS furnishedstate,
    nullif(energylabel, '') AS energylabel,
    nullif(availablefromdate, '') AS availablefromdate
)
FROM listing_archive
