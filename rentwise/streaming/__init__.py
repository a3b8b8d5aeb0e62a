"""Structured Streaming jobs over the listing topic.

Every job reads the topic from its earliest offsets, keeps its own
checkpoint, and writes to a sink with exactly-once semantics (the file sink,
or ``foreachBatch`` writes keyed by batch id), so a stop and a restart from the
checkpoint neither lose nor repeat output.
"""
