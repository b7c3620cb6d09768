"""Structured Streaming jobs that incrementally update warehouse tables.

None of them sets a watermark. Votes and edits can update an item of any age, so late data must be accepted.
"""
