"""A power grid data warehouse on Spark: landed extracts, a raw vault and a galaxy schema."""
