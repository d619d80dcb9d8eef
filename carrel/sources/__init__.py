"""Data sources and sinks: source databases, file folders and the warehouse."""
