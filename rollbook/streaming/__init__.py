"""Streaming jobs that keep counts, workbooks and histories up to date as records arrive.

Census records can arrive years late and must still be counted, so no stream uses a watermark. State
is held in Spark's keyed state store, and each micro-batch accesses only its own keys. Every file is
validated before its batch runs. Each stream stores its checkpoint alongside its tables and resumes
after a restart without data loss or duplicates.
"""
