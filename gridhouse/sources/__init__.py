"""Source table definitions and access to landed extracts and the operational database."""
