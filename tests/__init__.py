"""Tests for the territory_stats library."""
