"""Structured Streaming jobs that incrementally update stored tables as new data arrives.

No job uses a watermark, because corrections can arrive years late and must still be applied. Each
job resumes from a checkpoint stored alongside its table, and batch processing is idempotent.
"""
