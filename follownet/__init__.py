"""follownet: analytics over follower graphs stored as edge lists, built on Spark DataFrames.

A follow row ``(user_id, follower_id)`` is read as the directed edge ``user_id -> follower_id``.
Every operator takes and returns lazy DataFrames; Spark plans and runs the work.

Subpackages:

* ``sources``   -- readers for Parquet tables and raw text dumps, line parsers, and file sinks.
* ``functions`` -- reusable column expressions (id parsing, action normalisation).
* ``operators`` -- graph operators: degrees, paths, triangles, neighbourhoods, iterative
  algorithms, sketches, and the profile and event cleaning steps.
* ``plans``     -- complete jobs that read a folder of tables and return a result DataFrame.
* ``streaming`` -- Structured Streaming jobs over the follow event stream.
"""

__version__ = "0.1.0"
