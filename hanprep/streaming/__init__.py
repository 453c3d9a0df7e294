"""The call-log jobs over the log read as a stream (Structured Streaming)."""
