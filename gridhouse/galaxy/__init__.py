"""Stage two: build a galaxy schema of nine conformed dimensions and six facts from the vault."""
