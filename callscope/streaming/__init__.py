"""Structured Streaming jobs over the call stream.

Calls arrive as files in a landing folder, in arrival (``received_at``)
order. Each job is a ``foreachBatch`` sink whose writes are idempotent per
micro-batch id, so a batch replayed after a failure or restart rewrites
exactly what it wrote before: nothing is lost or counted twice.
"""
