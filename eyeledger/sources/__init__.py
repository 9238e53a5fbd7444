"""Landed tables (declared schemas, batch and stream reads), file exports and JDBC."""
