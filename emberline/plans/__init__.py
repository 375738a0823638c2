"""Domain jobs. Each public job takes ``(spark, root)``, where ``root`` is a
folder of parquet tables named after the raw tables, and returns a DataFrame.
Jobs that persist a table write it under the session's shared folder and
return the table read back."""
