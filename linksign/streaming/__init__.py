"""Structured Streaming over the link feed.

The feed is processed in two stages.  :func:`linksign.streaming.feed.track_deliveries`
is the one stateful stage: it marks each message's first delivery and writes
an annotated delivery log through Spark's exactly-once file sink.  Every other
stream (counts, validation, scoring) reads that log as a file stream, so each
query holds at most one stateful operator and restarts from its checkpoint.
"""
