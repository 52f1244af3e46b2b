"""Stored tables, CSV landing files, monthly backfill and routing, and JDBC
tables."""
