"""Predefined jobs that run on a directory of the shop's tables.

Each job takes ``(spark, tables)`` and returns a DataFrame. Jobs that depend on the seed or the
shop's rules also take a ``config``. Jobs that write data take an ``output`` directory, which
defaults to scratch space that lasts for the lifetime of the Spark application.

Where the input fully determines the result, a ``*_SQL`` constant next to the job holds the
equivalent DuckDB query for the default config, over views named after the tables. The tests
compare each job's output with its reference query.
"""
