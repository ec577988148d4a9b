"""Typed readers and the cleaned views every job starts from."""
