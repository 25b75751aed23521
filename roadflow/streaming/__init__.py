"""Structured Streaming jobs.

Traffic events can arrive days late, and a watermark would drop them. Jobs that must count every event therefore
keep their state in their target table: a micro-batch reads and rewrites only the affected time partitions, and
executor memory does not grow with history. ``watermarked`` provides variants that use Spark's state store, for
feeds with bounded lateness.

Each job takes a streaming DataFrame and returns a ``DataStreamWriter`` to pass to ``runner.start``.
"""
