"""Structured Streaming: landing files to silver, and live views over silver."""
