"""Jobs: each reads the stored tables of a data folder, runs operators and returns a DataFrame.

Every job takes ``(spark, data_dir)``; jobs with side outputs (report folders, quarantine
tables, new snapshot versions) also take an output folder, defaulting to a fresh folder under
the cluster's shared ``spark.checkpoint.dir``.
"""
