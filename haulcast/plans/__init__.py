"""Job entry points that connect a data folder's tables to the library's transformations and sinks.

A job is called as ``job(spark, data)`` and returns its result as a DataFrame. ``data`` is a folder or
a :class:`haulcast.Dataset`. Jobs that write output also take ``output_dir``, which defaults
to a new folder under ``spark.checkpoint.dir``.
"""
