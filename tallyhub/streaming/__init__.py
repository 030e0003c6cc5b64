"""Structured Streaming implementation of the service.

Each ``maintain_*`` function builds a stream writer that keeps a store up to date and works with
any trigger. Each ``stream_*`` job runs a writer over all available input and returns the final
state. Results are independent of arrival order and batching, and late rows are never dropped.
"""
