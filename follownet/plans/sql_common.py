"""Shared SQL fragments for the reference queries that test the Spark jobs.

Each job module keeps the SQL that states its result as a top-level constant beside the job; these
fragments are the common ``WITH`` clauses they start from. The SQL is written for DuckDB over the
tables registered as views under their own names, and is used only to check results.
"""

# Non-null snapshot edges, every copy kept.
EDGES_CTE = "e AS (SELECT user_id AS src, follower_id AS dst FROM edges WHERE user_id IS NOT NULL AND follower_id IS NOT NULL)"

# The simple graph: distinct non-null pairs without self-follows.
SIMPLE_CTE = EDGES_CTE + ", s AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst)"

# Undirected links of the simple graph as x < y.
LINKS_CTE = SIMPLE_CTE + ", u AS (SELECT DISTINCT least(src, dst) AS x, greatest(src, dst) AS y FROM s)"

# ASCII white space trimmed from both ends, then an exact integer literal, else null.
_TRIM = "regexp_replace({0}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')"
PARSE_ID = (
    "CASE WHEN regexp_matches(" + _TRIM + ", '^[+-]?[0-9]+$') THEN TRY_CAST(" + _TRIM + " AS BIGINT) END"
)

# Edges parsed from the raw dump: fields 1 and 2 split at commas must both be ids.
DUMP_EDGES_CTE = (
    "f AS (SELECT value, "
    + PARSE_ID.format("split_part(value, ',', 1)")
    + " AS src, "
    + PARSE_ID.format("CASE WHEN strpos(value, ',') > 0 THEN split_part(value, ',', 2) ELSE '' END")
    + " AS dst FROM edge_lines), d AS (SELECT src, dst FROM f WHERE src IS NOT NULL AND dst IS NOT NULL)"
)


def closed_walks_sql(cte: str, table: str) -> str:
    """``(closed_walks, triangles)`` over edges named ``table`` inside ``cte``."""
    return (
        f"WITH {cte}, m AS (SELECT src, dst, count(*) AS c FROM {table} GROUP BY src, dst), "
        "p AS (SELECT m1.src AS a, m2.dst AS c, sum(m1.c * m2.c) AS n FROM m m1 JOIN m m2 ON m1.dst = m2.src GROUP BY 1, 2), "
        "w AS (SELECT coalesce(sum(p.n * m3.c), 0)::BIGINT AS closed_walks FROM p JOIN m m3 ON m3.src = p.c AND m3.dst = p.a) "
        "SELECT closed_walks, closed_walks // 3 AS triangles FROM w"
    )


def closed_paths_sql(cte: str, table: str) -> str:
    """``(closed_paths, triangles)``: paths counted once whatever the closing edge's copies."""
    return (
        f"WITH {cte}, m AS (SELECT src, dst, count(*) AS c FROM {table} GROUP BY src, dst), "
        "p AS (SELECT m1.src AS a, m2.dst AS c, sum(m1.c * m2.c) AS n FROM m m1 JOIN m m2 ON m1.dst = m2.src GROUP BY 1, 2), "
        "w AS (SELECT coalesce(sum(p.n), 0)::BIGINT AS closed_paths FROM p JOIN m m3 ON m3.src = p.c AND m3.dst = p.a) "
        "SELECT closed_paths, closed_paths // 3 AS triangles FROM w"
    )
