"""Row-set comparison of a Spark DataFrame with a DuckDB result, for the tests."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

TABLES = [
    "interaction_claims",
    "disease_associations",
    "gene_crosswalk",
    "ontology_terms",
    "label_cache",
    "term_lookups",
    "predicate_map",
    "model_terms",
]


def duckdb_views(data_dir: str):
    """A DuckDB connection with one view per input table of ``data_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def diff(spark_counter: Counter, duck_counter: Counter, limit: int = 5) -> str:
    """Empty string when equal, else a short description of the difference."""
    if spark_counter == duck_counter:
        return ""
    only_s = spark_counter - duck_counter
    only_d = duck_counter - spark_counter
    return (
        f"spark {sum(spark_counter.values())} rows, sql {sum(duck_counter.values())} rows; "
        f"only in spark {list(only_s.items())[:limit]}; only in sql {list(only_d.items())[:limit]}"
    )


def spark_fingerprint(df) -> tuple[int, int]:
    """(rows, sum of a 60-bit MD5 prefix of each row): an order-free checksum for large results."""
    from pyspark.sql import functions as F

    text = F.concat_ws("\u001f", *[F.col(c).cast("string") for c in df.columns])
    h = F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("decimal(38,0)")
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("s")).collect()[0]
    return int(r["n"]), int(r["s"] or 0)


def duck_fingerprint(con, sql: str, columns: list[str]) -> tuple[int, int]:
    """The same checksum as ``spark_fingerprint`` over a DuckDB query."""
    text = "concat_ws(chr(31), " + ", ".join(f"CAST({c} AS VARCHAR)" for c in columns) + ")"
    q = (
        f"SELECT count(*), coalesce(sum(CAST(('0x' || substr(md5({text}), 1, 15)) AS HUGEINT)), 0) "
        f"FROM ({sql})"
    )
    n, s = con.execute(q).fetchone()
    return int(n), int(s)
