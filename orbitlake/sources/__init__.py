"""Table readers, the archive fetcher and the table and file sinks."""
