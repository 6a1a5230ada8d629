"""Read-only catalogue reports, including dashboard metrics, career summaries and approximate aggregates."""
