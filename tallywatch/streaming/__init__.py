"""Structured Streaming jobs that incrementally update tables as transactions arrive.

Late data is always accepted, so state cannot be evicted with a watermark. These jobs therefore
store their state in Parquet tables instead of executor memory, and each micro-batch reads only
the keys and dates that it affects.
"""
