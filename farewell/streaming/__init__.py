"""Structured Streaming jobs that read input tables as file streams and update tables in ``output_dir``.

Rows may arrive weeks late and must still be counted, so no job drops late data with a watermark. When restarted with
the same ``output_dir``, a job resumes where it stopped without data loss or duplicates.
"""
