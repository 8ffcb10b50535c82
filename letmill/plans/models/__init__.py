"""Jobs that train on known homes to impute missing listing data."""
