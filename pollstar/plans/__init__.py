"""Named queries over a folder of entry tables, and the batch jobs."""
