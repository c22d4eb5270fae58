"""Multi-step batch jobs that write tables: extract, merge, load, export and publish."""
