"""Playmart loads video hit logs into a star schema and maintains it, using Apache Spark."""
