"""Structured Streaming jobs that read from inbox directories.

Each job processes all available data and stops. Its checkpoint is stored in the lake, so the next
run, on any cluster, resumes where the previous one finished or failed.
"""
