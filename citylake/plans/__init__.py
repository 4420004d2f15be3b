"""Jobs: each builds one table from the feed tables (or from landing files)."""
