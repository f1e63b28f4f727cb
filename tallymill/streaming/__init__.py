"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job processes any new files, updates its table and exits, so it can be scheduled at any
frequency. The jobs retain all late data, so none of them sets a watermark.
"""
