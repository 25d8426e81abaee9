"""Tests for the wickyard library."""
