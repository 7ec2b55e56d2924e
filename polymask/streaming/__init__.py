"""Structured Streaming versions of the intake and routing jobs.

Every stream keeps its progress and state in a checkpoint folder, so a restarted query neither
loses nor repeats input. Sinks that may see a micro-batch twice (``foreachBatch``) write each
batch into its own ``batch_id=<n>`` folder with overwrite, which makes a retried batch replace
its earlier attempt instead of adding to it.
"""
