"""Structured Streaming jobs that incrementally update stored tables as files arrive.

The jobs use no watermarks because data can arrive weeks late and no row may be dropped. Each job
stores its checkpoint and tables together in ``output_dir``. When restarted with the same folder,
it resumes from the checkpoint without losing or duplicating rows.
"""
