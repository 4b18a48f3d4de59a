"""tessera: PySpark jobs for a movie catalog, ratings, a co-appearance graph,
weather readings, orders, a dropped-file sales feed, text, people and a
revenue model.

Everything is expressed with the DataFrame / SQL / Structured Streaming API so
that Catalyst plans the work and it scales out with the cluster.  The package
is split into:

* ``functions``  column expressions (parsers, tokenizers, title rules)
* ``sources``    readers that turn raw tables and files into typed DataFrames
* ``operators``  DataFrame -> DataFrame transformations
* ``streaming``  Structured Streaming jobs
* ``plans``      ready-to-run jobs of ``(spark, data_dir)`` over the raw tables
"""

__version__ = "0.1.0"
