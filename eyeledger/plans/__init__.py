"""The analyses, one module per area, each beside a ``<module>_sql.py`` of reference statements."""
