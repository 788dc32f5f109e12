"""Every job as a function of ``(spark, root)``.

``root`` is the folder holding the tables as ``<name>.parquet``. Jobs that write outputs
(reports, snapshots, saved replies) put them under the shared work folder named by
``spark.checkpoint.dir`` and return the written copy.
"""
