"""Project cost control on Spark.

Cleans daily planned and actual spend per project, accumulates spend against
plan, forecasts cost at completion, scores project health, logs each project's
first threshold breach and builds the tables a cost dashboard needs, as
composable ``DataFrame -> DataFrame`` operators on Spark built-in functions.
"""

__version__ = "0.1.0"
