"""End-to-end jobs that read from input paths and write to an output path.

Every job commits its output atomically, overwrites existing output only when requested,
and returns a `rangeloom.jobs.report.JobReport`. Run them with ``python -m rangeloom``.
"""
