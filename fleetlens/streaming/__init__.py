"""Structured Streaming jobs that process all available files under ``data_dir`` and then stop.

Rerunning a job with the same ``out_dir`` resumes from its checkpoint. Late-arriving rows are applied in event
order, so results do not depend on micro-batch boundaries.
"""
