"""Parquet, text and CSV sinks. An interrupted job never leaves an output directory partially overwritten."""
