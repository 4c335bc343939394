"""Named end-to-end jobs. Each takes ``(spark, data_dir)``: a SparkSession and the folder
holding the input tables as ``<name>.parquet``, and returns a DataFrame."""
