"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

A plan applies the library's operators and jobs to the directory's tables (see ``sources.tables``)
without modifying them. A plan that writes does so in a new directory under ``spark.checkpoint.dir``
and returns its output, which makes it a dry run of that job on real data.
"""
