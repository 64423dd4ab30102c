"""Structured Streaming: the topic consumer, the producer, sinks and progress capture."""
