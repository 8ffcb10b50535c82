"""Jobs that export listings and keep the stored listing tables up to date."""
