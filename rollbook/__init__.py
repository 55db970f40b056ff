"""Maintain a consistent student registry, its counters and its change log on Spark.

Layers, from lowest to highest: ``functions`` (column expressions), ``operators`` (generic DataFrame
transformations), ``sources`` (readers and writers) and ``steps`` (registry building blocks).
``plans`` contains the batch jobs and ``streaming`` contains the streaming jobs.
"""

__version__ = "0.1.0"
