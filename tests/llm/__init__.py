"""Tests for the training-data operators. All text and personal data in them is synthetic."""
