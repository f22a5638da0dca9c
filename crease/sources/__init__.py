"""Readers: landed match files (a folder of CSV files or a listing table) and the
stored Parquet tables of a data folder."""
