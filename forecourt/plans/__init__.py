"""The dealership's datasets and the jobs and reports built on them.

Every public job takes ``(spark, base)`` where ``base`` is the folder holding the
landed tables (``registration_lines``, ``client_lines``, ``prospect_lines``,
``catalogue_raw``, ``client_store``, ``client_updates``, each a Parquet table).
"""
