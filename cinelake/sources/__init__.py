"""Schema definitions, readers, writers and shared scratch storage."""
