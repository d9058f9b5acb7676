"""Complete jobs: each reads the tables of a data folder and returns one result DataFrame.

Jobs that must leave files behind (text reports, single CSV files, staged paths) write them under
a fresh folder below ``spark.checkpoint.dir`` (or a folder the caller passes) and return the
result read back from those files.
"""
