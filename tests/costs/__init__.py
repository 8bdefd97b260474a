"""Tests for the shuffle, memory and broadcast costs of jobs."""
