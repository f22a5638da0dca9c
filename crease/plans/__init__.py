"""Jobs and queries over a data folder; each query takes ``(spark, data_dir)``."""
