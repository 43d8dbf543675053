"""tidemark: event analytics on Spark DataFrames and Structured Streaming.

Windowed counts, top-N leaderboards and full rankings per event-time window,
running word counts, JSON event decoding and rendering, punctuated watermarks,
raw CSV line ingestion with quarantine, topic (message bus) audits and tails,
and table/JDBC sinks that bind by position. The ``llm`` package prepares text
corpora as training data; nothing else depends on it.
"""

__version__ = "0.1.0"
