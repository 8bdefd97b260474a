"""Models trained on historical grid data: load, line losses, overdue work and anomalies."""
