"""Typed table scans and the versioned table store."""
