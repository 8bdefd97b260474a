"""Load plans: ordered steps, their audit table, and failure injection drills."""
