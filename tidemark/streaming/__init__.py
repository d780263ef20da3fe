"""Structured Streaming jobs: continuous ingest, refresh and monitoring.

Streams read a folder that collectors keep adding Parquet files to; Spark
takes new files in arrival (modification time) order. Every job keeps its
progress in a checkpoint folder, so a restarted query resumes where the
last committed micro-batch ended.
"""
