"""Sinks: sharded CSV and JSON Lines, and one result written to several places."""
