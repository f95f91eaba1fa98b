"""Sinks that write delivered files and typed rows to the raw zone, and typed rows to the lake."""
