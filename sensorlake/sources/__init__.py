"""Data sources and sinks: the topic, lake tables, the catalog and saved models."""
