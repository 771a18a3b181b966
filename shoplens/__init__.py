"""shoplens: e-commerce and clickstream analytics on Spark DataFrames.

The library turns six shop tables (visits, page hits, orders, order lines,
refunds and products) into sales, traffic, conversion, landing-page and funnel
reports. Every report is a function from DataFrames to a DataFrame built from
Spark's own operators, so Catalyst prunes columns, pushes filters to the
Parquet scan and picks join strategies; nothing is computed on the driver.

Layout:

* ``sources``   - table schemas, loading with schema checks, atomic table stores
* ``functions`` - column expressions: calendar keys, exact rounding, URL sets
* ``operators`` - reusable session-grain building blocks, ranking, ordering
* ``plans``     - the reports themselves
* ``streaming`` - Structured Streaming versions of the live reports
* ``jobs``      - ``(spark, data_dir)`` entry points that read the tables and
  run one report each
"""

__version__ = "0.1.0"
