"""Jobs: each binds operators to a folder of Parquet tables and returns a DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet file per table.
"""
