"""Spark pipelines that turn raw API responses for 5v5 matches into tables, reports and models.

Logic is written as DataFrame-to-DataFrame transformations. Each has a matching job, ``run_<name>(spark, data_dir)``,
that reads its input from a directory; ``python -m matchmill list`` lists all jobs.
"""

__version__ = "0.1.0"
