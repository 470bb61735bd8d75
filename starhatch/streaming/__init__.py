"""Streaming jobs.

Each call processes the files that have arrived since the last call with the same ``out_dir`` and returns
the stored result. No job sets a watermark, so late data is never dropped.
"""
