"""Read tables from folders and write a job's results as a new version."""
