"""Pipeline jobs, in data flow order: landing, load, marts, then monitoring and studies.

Each module defines its DataFrame transformations, followed by the named queries. A query takes
``(spark, data_dir)`` and runs those transformations on a data directory.
"""
