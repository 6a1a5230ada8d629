"""Batch jobs that write to the lake and the warehouse."""
