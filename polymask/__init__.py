"""Spark-native cleaning of dated polygon alerts against a yearly polygon mask.

Subpackages:
  functions  geometry column operators (validity, repair, buffer, overlay, areas)
  sources    readers and writers: alert view, mask tables, zipped shapefile deliveries, run outputs
  operators  relational building blocks: filters, spatial joins, connected components, NOT IN pruning
  plans      the yearly jobs and reports built from those blocks
  streaming  Structured Streaming versions of the intake and routing jobs
"""

__version__ = "0.1.0"
