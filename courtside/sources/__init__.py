"""Readers and writers for Parquet folders, CSV files and deliveries, published stores and scratch storage."""
