"""Tables updated incrementally by Structured Streaming as timing data arrives.

A session may be re-fetched months later and late rows must not be dropped, so no watermark can
finalize a window or a join. State is therefore stored in Parquet tables, where it can grow, rather
than in the executors' state stores, where it could never be evicted.
"""
