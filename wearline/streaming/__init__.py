"""Tables maintained by Structured Streaming that handle late, duplicate and corrected rows.

None of them uses a watermark, because corrections can arrive at any time. State is kept in Spark's state store.
"""
