"""Readers and writers for input tables, CSV exports, message channels, models and result tables."""
