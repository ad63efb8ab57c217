"""Batch jobs.  Each job has a DataFrame-to-DataFrame core and a runner taking
(spark, folder) that reads the stored tables from `folder`."""
