"""Jobs that analyse the listing archive: data quality, listing history, rents and cross-agency matching."""
