"""Data sources and sinks: directories, the catalog and SQL databases."""
