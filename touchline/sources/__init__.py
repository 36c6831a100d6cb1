"""Reading and writing: stored tables, landing files, captured API responses and Bronze ingestion."""
