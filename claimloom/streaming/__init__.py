"""Structured Streaming jobs that update results incrementally as files arrive.

Rows can arrive months late and must still be included, so no job uses a watermark. Results are
independent of arrival order, micro-batch boundaries and restarts.
"""
