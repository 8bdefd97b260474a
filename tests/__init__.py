"""Tests for the gridhouse library."""
