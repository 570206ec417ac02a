"""Batch jobs that combine the operators with reads and writes."""
