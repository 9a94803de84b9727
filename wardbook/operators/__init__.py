"""Pipeline operators from raw input to reports: validation, upserts, cleaning, scoring and marts."""
