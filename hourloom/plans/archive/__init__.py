"""Jobs for sensor readings from the daily file archive and the paginated readings service."""
