"""tillroll: Spark jobs that turn raw retail invoice lines into sales facts and reports.

Layers:

- ``functions``: column expressions (date rule, money sums, labels, CSV field splitting).
- ``sources``: readers and writers for raw lines, the fact table, reports and delivered files.
- ``operators``: lazy DataFrame -> DataFrame transformations (cleaning, reports, analytics).
- ``plans``: runnable jobs taking ``(spark, data_dir)``; they read the input tables and
  call the operators.
- ``streaming``: Structured Streaming jobs over the delivered-file feed.
"""

__version__ = "0.1.0"
