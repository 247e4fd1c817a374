"""Tables updated incrementally by Structured Streaming as files arrive.

Corrections can arrive months late, so no stream uses a watermark or drops late data. Results depend
only on which rows have arrived, regardless of arrival order, micro-batch boundaries or restarts.
"""
