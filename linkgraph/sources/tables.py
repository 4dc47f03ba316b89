"""Generic table reading: format by extension, header canonicalisation, column roles.

Exports name their columns differently from release to release (``gene_name``,
``gene_claim_name``, ``targetId`` ...). A table is described by *roles*: each
role is found by one of several exact header names or, failing that, by the
first header containing a substring. Role discovery only looks at
``DataFrame.columns`` (metadata), so it runs no Spark job; a missing required
role raises ``ValueError`` before any data is read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from linkgraph.functions.text import clean_text

CANDIDATE_DELIMITERS = ("\t", ",", ";", "|")


@dataclass(frozen=True)
class Role:
    """One output column of a table and how to find it among the input headers."""

    name: str
    dtype: DataType = StringType()
    names: tuple[str, ...] = ()
    contains: str | None = None
    required: bool = False
    #: In text files the cell may hold several values (``123,456``). The column has the first one; an array column named in the
    #: plural (``pmids`` for ``pmid``) has them all.
    first_of_list: bool = False


def canonical_header(name: str) -> str:
    """Header as matched against roles: trimmed, lower case, inner spaces as '_'."""
    return "_".join(name.strip().lower().split())


def format_of(path: str) -> str:
    """Input format chosen from the path's extension: parquet, tsv or csv."""
    p = path.rstrip("/").lower()
    if p.endswith(".parquet") or p.endswith(".pq"):
        return "parquet"
    if p.endswith(".tsv") or p.endswith(".txt") or p.endswith(".tab"):
        return "tsv"
    return "csv"


def sniff_delimiter(spark: SparkSession, path: str) -> str:
    """Pick the delimiter of a delimited text file from its first line.

    Reads one line (``limit(1)``) and takes the candidate that occurs most
    often in it; tab wins ties.
    """
    first = spark.read.text(path).limit(1).collect()
    if not first:
        return ","
    line = first[0][0] or ""
    counts = [(line.count(d), -i, d) for i, d in enumerate(CANDIDATE_DELIMITERS)]
    best = max(counts)
    return best[2] if best[0] > 0 else ","


#: Stored types that Spark reads as another type without a cast.
WIDENED = {("int", "bigint"), ("smallint", "int"), ("smallint", "bigint"), ("float", "double")}


def declared_schema(stored: StructType, roles: list[Role], found: dict[str, str | None]) -> StructType:
    """The columns that carry a role, with the role's type; one that is stored in a type Spark can't read so keeps it, and is cast later."""
    fields = {}
    for role in roles:
        if found[role.name] is not None:
            own = stored[found[role.name]].dataType
            fits = own == role.dtype or (own.simpleString(), role.dtype.simpleString()) in WIDENED
            fields[found[role.name]] = StructField(found[role.name], role.dtype if fits else own)
    return StructType(list(fields.values()))


def read_raw(
    spark: SparkSession,
    path: str,
    fmt: str | None = None,
    sep: str | None = None,
) -> DataFrame:
    """Read a table as stored: Parquet with its own types, text formats as all strings.

    Delimited text is read with a header line, quote-aware (``escape='"'``),
    without type inference and without trimming; ``sep=None`` sniffs the
    delimiter of the first line.
    """
    fmt = fmt or format_of(path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if sep is None:
        sep = sniff_delimiter(spark, path)
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def resolve_roles(columns: list[str], roles: list[Role], table: str = "table") -> dict[str, str | None]:
    """Map each role to the input column that carries it (``None`` if absent and optional)."""
    canon = {}
    for c in columns:
        canon.setdefault(canonical_header(c), c)
    found: dict[str, str | None] = {}
    for role in roles:
        hit = None
        for n in role.names or (role.name,):
            if n in canon:
                hit = canon[n]
                break
        if hit is None and role.contains:
            for k, orig in canon.items():
                if role.contains in k:
                    hit = orig
                    break
        if hit is None and role.required:
            raise ValueError(
                f"{table}: no column for '{role.name}' "
                f"(looked for {list(role.names or (role.name,))}"
                f"{' or a header containing ' + repr(role.contains) if role.contains else ''}); "
                f"found columns {columns}"
            )
        found[role.name] = hit
    return found


def _value(role: Role, column: Column, stored: str) -> Column:
    """A column as stored; text that stands for a number or time is null where it is a missing-value token."""
    if stored != "string" or isinstance(role.dtype, StringType):
        return column
    text = F.split(column, "[,;|]")[0] if role.first_of_list else column
    return clean_text(text)


def _all_values(role: Role, column: Column) -> Column:
    """All values of a cell that may hold several, without the missing ones."""
    values = F.transform(F.split(column, "[,;|]"), lambda text: clean_text(text).cast(role.dtype))
    return F.coalesce(F.filter(values, lambda v: v.isNotNull()), F.array().cast(ArrayType(role.dtype)))


def read_table(
    spark: SparkSession,
    path: str,
    roles: list[Role],
    table: str = "table",
    fmt: str | None = None,
    sep: str | None = None,
    with_row_order: bool = False,
) -> DataFrame:
    """Read ``path`` into exactly the role columns, cast to their declared types.

    Absent optional roles become typed null columns. A text column whose cells may
    hold several values is followed, after all roles, by an array column. With ``with_row_order``
    a ``_row`` column gives each row's position in its file (Parquet row
    index, ordered by file), used where a later row must win over an earlier one.
    """
    raw = read_raw(spark, path, fmt=fmt, sep=sep)
    found = resolve_roles(raw.columns, roles, table)
    if (fmt or format_of(path)) == "parquet":
        raw = spark.read.schema(declared_schema(raw.schema, roles, found)).parquet(path)
    stored = dict(raw.dtypes)
    cols = [
        (_value(r, F.col(f"`{found[r.name]}`"), stored[found[r.name]]) if found[r.name] is not None else F.lit(None))
        .cast(r.dtype)
        .alias(r.name)
        for r in roles
    ]
    lists = [r for r in roles if r.first_of_list and stored.get(found[r.name]) == "string"]
    cols += [_all_values(r, F.col(f"`{found[r.name]}`")).alias(f"{r.name}s") for r in lists]
    if with_row_order:
        if (fmt or format_of(path)) == "parquet":
            order = F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.row_index").alias("row"),
            )
        else:
            order = F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.monotonically_increasing_id().alias("row"),
            )
        cols.append(order.alias("_row"))
    return raw.select(*cols)
