"""Continuous loads with Structured Streaming. Each can be stopped, resumed and replayed safely.

A ``start_...`` function takes any streaming DataFrame and returns the running query. The matching
``stream_...`` job watches a folder for new files and stores its checkpoint next to the target table.
With an ``interval`` a job keeps running; without one it processes the available data and returns the table.
"""
