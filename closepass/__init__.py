"""closepass: daily asteroid close-approach feeds turned into typed tables and answered
questions, as Spark DataFrame and Structured Streaming jobs."""
