"""Structured Streaming jobs over the follow event stream.

Every job reads the event table as a file stream (one micro-batch per new file, in arrival order),
keeps its running state in Spark's checkpointed state store, and writes each micro-batch's output
exactly once through :mod:`follownet.streaming.commit`, so a job stopped at any point resumes from
its checkpoint without losing or repeating rows.
"""
