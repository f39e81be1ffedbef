"""Structured Streaming drivers of the warehouse: no watermark.

Lateness is unbounded and deletes last for ever, so no state is evicted by time. State
lives in the warehouse tables, updated from ``foreachBatch``; each micro-batch is keyed
by its batch id, so a batch replayed after a restart changes nothing.
"""
