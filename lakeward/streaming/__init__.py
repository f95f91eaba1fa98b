"""Streaming jobs that load and validate line tables.

Each job takes a streaming DataFrame of lines and returns a writer, which
:func:`lakeward.streaming.runner.start` runs from a checkpoint. No job sets a watermark, so late
data is never dropped and results do not depend on micro-batch boundaries.
"""
