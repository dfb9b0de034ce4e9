"""Continuous jobs built on Structured Streaming.

CDC files can arrive days late and more than once, so these jobs never drop data using watermarks.
Instead, results are designed to be independent of arrival order and micro-batch boundaries.
"""
