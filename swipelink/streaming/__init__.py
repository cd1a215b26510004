"""Structured Streaming versions of the jobs.

Rows can arrive months late and must never be dropped, so no job sets a watermark. State is kept in the state store
or in Parquet tables alongside the output. Each job is a class backed by one directory: ``writer`` returns a stream
writer that can be started with any trigger, and ``read`` returns the stored result. When restarted on the same
directory, a job resumes from its checkpoint without data loss or duplicates.
"""
