"""Jobs that extract page and feed contents before any site-specific filters are applied."""
