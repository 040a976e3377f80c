"""Declared table schemas, strict readers and sinks."""
