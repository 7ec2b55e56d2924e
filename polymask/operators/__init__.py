"""Relational building blocks: filters, spatial joins, connected components, key pruning."""
