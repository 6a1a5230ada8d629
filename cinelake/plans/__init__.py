"""Transformations shared by jobs and reports: cleaning rules, marts and deduplicated entity views."""
