"""Structured Streaming jobs that keep warehouse tables up to date.

Trips can arrive months late and must still be counted, so no job uses a watermark. Small state (per
region, bounding box or file) is kept in Spark's state store. When the state is as large as the
data, the stored table serves as the state and each micro-batch is compared against it.
"""
