"""The jobs, one function per query, each taking (spark, tables_folder)."""
