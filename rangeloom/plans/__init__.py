"""Ready-made queries over a folder of the standard tables, each ``(spark, data_dir)``.

Those that run a job write its output to a scratch folder and return what it wrote. Beside each
module, ``<name>_sql`` states the same results in DuckDB's SQL, which the tests compare with.
"""
