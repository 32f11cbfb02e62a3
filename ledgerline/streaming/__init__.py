"""Structured Streaming variants of the jobs.

The stream transforms reuse the batch transforms: parsing, validation and
enrichment are the same functions, applied to a streaming DataFrame read
from a landing folder of line files.
"""
