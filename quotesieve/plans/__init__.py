"""Job definitions: functions that take ``(spark, data_dir)``, read the input tables and return a DataFrame.

Jobs that write output also accept ``output_dir``, which defaults to a new directory in the shared work directory.
Where a job can be expressed in SQL, the matching ``*_sql`` module provides a DuckDB reference query, and the tests
compare the two results.
"""
