"""crease: ball-by-ball cricket data engineering on Apache Spark.

Landed match files (headerless, mixed-record CSV text) become typed delivery and
match tables; those become match, innings and player feature tables, which are
checked by data-quality rules. Every step is a lazy DataFrame plan built from
Spark's own operators, so it runs the same on a laptop and on a cluster.

Sub-packages:

* ``functions`` - column builders (lenient numbers and dates, trimming, the
  dismissal and rain-rule tests) used inside larger plans.
* ``sources`` - readers for landed files and stored tables.
* ``operators`` - DataFrame-to-DataFrame steps: tokenizing, parsing, features,
  quality checks, store maintenance and reports.
* ``plans`` - end-to-end jobs over a data folder, each taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming jobs over landing files.
"""

__version__ = "0.1.0"
