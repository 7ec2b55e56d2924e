"""Readers and writers: the alert view, mask tables, shapefile deliveries and run outputs."""
