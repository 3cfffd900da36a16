"""Structured Streaming jobs over the message log.

Each job is a stateless or stateful streaming query with a checkpoint, so a
restart resumes where it stopped: file sinks commit each micro-batch once, and
a restart neither repeats nor loses output.  No watermark is set anywhere --
late messages are processed like any other and never dropped.
"""
