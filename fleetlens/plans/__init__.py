"""Batch jobs that read the fleet tables under ``data_dir``, apply operators and return the result.

Jobs that write also take ``out_dir``. Tables written there by a previous run take precedence on read, so a rerun
continues from its own output. ``out_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
"""
