"""Structured Streaming loaders that apply landings as they arrive."""
