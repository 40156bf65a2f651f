"""Tests for the barflow library."""
