"""swaplens: Spark-native analytics for a crypto swap service.

The library turns raw swap records, an asset dimension, market turnover and
saved coin-listing responses into daily KPI reports, rankings, outlier and
stability screens, data-quality reports and a missing-coin catalogue.  Every
analysis is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans it and the work stays distributed.

Layout:

* ``sources``   - table readers with fixed schemas, listing JSON parsing
* ``functions`` - column expressions (duration parsing, weekdays, growth)
* ``operators`` - reusable distributed building blocks (dedup, exact
  percentiles, top-k, previous-value windows, materialisation)
* ``plans``     - the analyses themselves
* ``streaming`` - Structured Streaming versions of the curated load and the
  daily reports
* ``jobs``      - ``(spark, tables_dir) -> DataFrame`` entry points
"""

__version__ = "0.1.0"
