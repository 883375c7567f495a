"""Sinks: warehouse tables and views, and JDBC database tables."""
