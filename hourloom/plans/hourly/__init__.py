"""Backfill, scheduled loads, publishing and serving queries for the hourly table."""
