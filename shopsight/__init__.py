"""shopsight: commerce reporting and heart-risk classification on Apache Spark.

Subpackages:

* ``sources``   - declared schemas, validated readers, atomic report publishing
* ``functions`` - Column expressions (calendar parts, bands, parsing, rules)
* ``operators`` - DataFrame -> DataFrame building blocks (filters, joins,
  aggregations, windows, top-k, record checks, metrics)
* ``models``    - MLlib feature preparation, training, scoring and the registry
* ``plans``     - end-to-end queries and jobs, each a function of
  ``(spark, data_dir)``
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
