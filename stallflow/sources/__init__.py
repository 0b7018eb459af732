"""Data sources and sinks: input tables, drop folders, topics, persisted tables and the data lake."""
