"""Transmission network topology: islands, substation centrality and critical lines."""
