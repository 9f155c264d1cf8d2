"""Batch jobs, organized into one package per subject area.

Each module defines DataFrame transformations, followed by the jobs that run them. A job takes
``(spark, data_dir)`` and keyword options, and returns its result. Jobs that publish files take an
``output_dir``. A ``.sql`` file next to a job is its plain SQL equivalent, used for tests and as documentation.
"""
