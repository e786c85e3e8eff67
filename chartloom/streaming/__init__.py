"""Structured Streaming jobs that keep stored tables up to date as batches and calls arrive.

Data can arrive weeks late and must still be processed, so none of these jobs sets a watermark.
"""
