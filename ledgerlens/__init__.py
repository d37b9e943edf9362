"""Sales analytics on Spark over a star schema of order lines, customers and products.

The package is organised by what each part does:

* ``sources``    reading the four input tables with declared schemas, and publishing results;
* ``functions``  shared column expressions (calendar arithmetic, integer means, labels);
* ``operators``  reusable relational building blocks (dimension joins, ranking, baskets);
* ``plans``      the analyses themselves, each a ``DataFrame -> DataFrame`` function;
* ``streaming``  Structured Streaming jobs that keep stored tables current;
* ``jobs``       one ``(spark, tables_dir)`` entry point per published query.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
