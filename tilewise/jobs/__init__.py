"""Batch jobs that read files and write reports or keep stored tables up to date."""
