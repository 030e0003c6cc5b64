"""Steps that publish DataFrames to a store, shared by batch and streaming jobs.

Each step is idempotent and replaces only the keys affected by its input.
"""
