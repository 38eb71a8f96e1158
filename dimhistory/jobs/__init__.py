"""Batch jobs that apply operators to stored tables, with validation, quarantine and safe writes."""
