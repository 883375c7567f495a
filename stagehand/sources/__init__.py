"""Scans and sources: JDBC databases, the session catalog and combined extracts."""
