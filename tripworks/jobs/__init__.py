"""Jobs over a data folder: one function per job, taking (spark, root, ...)
and returning a DataFrame; ``reference_sql`` states the batch jobs in SQL."""
