"""Typed readers, parsers of the index export and the request log, and report writers."""
