"""Tests for the chartlake library."""
