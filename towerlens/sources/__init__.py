"""Reading exports, choosing snapshots, ingesting conformed tables and writing results."""
