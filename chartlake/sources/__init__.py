"""Readers and writers for landing areas, JSON files, the bronze layer and stored tables."""
