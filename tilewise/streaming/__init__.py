"""Structured Streaming jobs whose results do not depend on arrival order, batch boundaries or restarts.

Trips arrive weeks late and some are dated decades ahead, so Spark's watermarks would drop valid rows, and
without a watermark state grows unbounded. The state store therefore holds only fixed-size state per cell
or point. Everything else is kept in stored tables, where a micro-batch reads only the affected partitions.
Only ``final_counts`` requires ordered input; it finalizes hourly windows with a custom watermark.
"""
