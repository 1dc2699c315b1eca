"""End-to-end jobs that read raw tables and write reports.

Each job takes ``(spark, data_dir, output=None)``, publishes its tables under ``output`` and returns
its main report. Without ``output`` it writes to a new folder under ``spark.checkpoint.dir``.
"""
