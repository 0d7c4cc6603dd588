"""tickwise: US equity market-data jobs on Spark.

* ``tickwise.sources``: readers and parsers of the landed tables and raw files.
* ``tickwise.functions``: column expressions, the exchange clock, HTML and tree helpers.
* ``tickwise.operators``: DataFrame-to-DataFrame operators.
* ``tickwise.plans``: the jobs, each a function ``job(spark, data_dir) -> DataFrame``.
* ``tickwise.streaming``: Structured Streaming jobs over the live feeds.
"""
