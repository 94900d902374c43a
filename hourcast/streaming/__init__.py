"""File-stream ingestion and running counts with Structured Streaming."""
