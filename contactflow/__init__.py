"""contactflow: consolidate CRM contacts and sales customers into one lead list on Spark.

The package is organised the way a Spark job is read:

* ``sources``   - readers and writers (Parquet tables, JSON, CSV, JDBC, the contact REST API);
* ``functions`` - column expressions (text staging, slot choice, phone digits, e-mail keys);
* ``operators`` - DataFrame -> DataFrame building blocks (filters, joins, versions, profiles,
  graph components, matching);
* ``plans``     - the jobs themselves, each a function of ``(spark, source_dir)``;
* ``streaming`` - Structured Streaming jobs over the contact API's responses.
"""

__version__ = "0.1.0"
