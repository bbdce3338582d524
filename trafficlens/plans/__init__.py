"""Jobs: the operators run over a folder of stored tables.

Every job takes a ``SparkSession`` and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame, so callers decide
where results go and Spark plans each job as a whole.
"""
