"""Weather data pipelines and analyses, organised by subject.

Each module contains up to three kinds of function. Transformations take DataFrames and implement
the logic. Jobs take a session and paths, and write their results. Named queries take
``(spark, data_dir)`` and run a transformation or job on the tables in a data directory, with the
default settings.
"""
