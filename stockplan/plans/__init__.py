"""Ready-made jobs: each reads a folder of tables and runs one analysis end to end.

Every job has the signature ``job(spark, tables_dir) -> DataFrame``. Jobs that write tables put them
in a run folder under the session's shared checkpoint folder (see ``stockplan.workspace``).
"""
