"""Ready-made reports and jobs over a deployment folder of tables.

Every function takes ``(spark, folder)``, where ``folder`` holds the tables
``topic_log``, ``offset_ledger``, ``partition_offsets``, ``consumer_groups``,
``publish_requests`` (and ``events`` for the cross-check views), and returns a
DataFrame.  Jobs that write tables put them in a fresh folder under the
session's ``spark.checkpoint.dir`` and return what they wrote.
"""
