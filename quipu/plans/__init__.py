"""Queries and jobs.  Every public function taking ``(spark, base)`` reads
the raw extracts from the folder ``base`` and returns a DataFrame; the
building blocks they share take and return DataFrames."""
