"""Writers: CSV exports, catalog tables, an external warehouse and a message topic."""
