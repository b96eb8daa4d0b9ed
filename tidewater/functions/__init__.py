"""Column-level helpers: typed parsing of text and calendar arithmetic."""
