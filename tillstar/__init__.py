"""Retail sales analytics on Apache Spark.

Order exports are cleaned, loaded into a star schema, and turned into reports, customer segments
and forecasts. The packages build on each other in this order:

- ``functions``: column expressions.
- ``sources``: files, databases and published tables.
- ``operators``: DataFrame transformations and model fitting.
- ``plans``: batch jobs that read, transform, validate and publish.
- ``streaming``: jobs that update tables incrementally as order lines arrive.
- ``queries``: predefined queries over a directory of tables.

The optional package ``llm`` prepares training data for language models; nothing here imports it.
"""

__version__ = "0.1.0"
