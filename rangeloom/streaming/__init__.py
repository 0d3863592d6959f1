"""Structured Streaming jobs that incrementally update stored results as files arrive.

Each job stores its checkpoint and results in one directory, and a restart from that directory
resumes without losing or duplicating rows. No job sets a watermark: late data is always processed,
so state is kept in the stored tables rather than on the executors.
"""
