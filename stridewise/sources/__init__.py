"""Readers and writers of the job's logs, topics and tables."""
