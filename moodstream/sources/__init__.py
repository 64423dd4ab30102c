"""Readers and writers: table folders, the labeled corpus, the message topic and saved models."""
