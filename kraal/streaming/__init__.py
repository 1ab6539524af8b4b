"""Structured Streaming jobs: landed batches and landing lines processed as they arrive.

Every job keeps its progress in a checkpoint folder and writes with an
exactly-once or idempotent sink, so a stopped stream resumes where it left
off without losing or repeating output.
"""
