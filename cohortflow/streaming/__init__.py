"""Tables updated incrementally by Structured Streaming as log records arrive.

No stream uses a watermark, because records can arrive days late and must still be processed. Each
keeps its state in a single streaming aggregation, which pre-aggregates before the shuffle, and
writes only the changes from each micro-batch.
"""
