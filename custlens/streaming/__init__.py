"""Structured Streaming jobs that keep tables up to date as invoice-line files arrive.

The feed may redeliver a line weeks later, or post a sale years after it was made. A watermark
would let late duplicates through and drop late-arriving sales, so none of these jobs uses one.
"""
