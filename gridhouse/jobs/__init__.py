"""Jobs that run both load stages, and their derived outputs."""
