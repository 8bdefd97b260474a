"""Tests that compare the operators with brute-force references on small datasets."""
