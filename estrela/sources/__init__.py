"""Readers and writers: declared-schema sources, CSV/JSON/JDBC edges, folder moves."""
