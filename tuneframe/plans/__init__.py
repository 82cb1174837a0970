"""Predefined queries over a directory of the standard tables, each a function of `(spark, sf_dir)`.

They connect tables to operators and jobs using the default settings, tokenizer and stub models. Queries that
run a job write to a temporary directory; call the job directly to keep its output. Where a query can be
expressed in SQL, `sql/<name>.sql` holds the DuckDB equivalent, and the tests compare the two results.
"""
