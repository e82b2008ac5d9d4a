"""Readers and writers: landed JSON batches, Parquet data sets, catalog tables."""
