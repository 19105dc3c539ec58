"""Structured Streaming jobs: landing files to bronze, declarative silver, gold refresh."""
