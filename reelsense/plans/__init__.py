"""End-to-end jobs over a folder of tables.

Every function here takes ``(spark, tables_dir)``, reads the named Parquet
tables from that folder and returns the job's result as a DataFrame. Jobs that
write output also have a form taking explicit input and output locations.
"""
