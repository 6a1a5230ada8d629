"""Spark jobs that build a data lake, marts, audits and reports from daily film-catalogue dumps."""
