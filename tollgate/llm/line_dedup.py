"""Drop lines that many documents share, such as menus, notices and boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.shared import WHITE_SPACE, hash128, lower_ascii, saved


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without outer ASCII white space, A-Z lower-cased."""
    return lower_ascii(F.trim(line, F.lit(WHITE_SPACE)))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep each widely shared line only in the document with the largest id.

    Lines are exploded with their positions and reduced to hashes. A key of at
    least ``min_chars`` characters found in at least ``min_docs`` distinct
    documents loses all its lines except those of the largest id that holds it.
    The lines that stay are put together again by position.

    Returns one row per input row: ``row`` (the input row as a struct, so no
    column name can clash), ``kept_text``, ``n_lines`` (before dropping) and
    ``n_dropped``. Rows with equal ids count as one document. Rows with a null
    id are returned whole and count for no line. A null text is one empty line.

    A line that a third of all documents hold is counted in two steps, first
    per document and then with map-side sums. Its rows meet the verdict in a
    join of two written tables, which adaptive execution splits.
    """
    source = docs.select(F.struct(*docs.columns).alias("row"), docs[id_col].alias("id"),
                         F.coalesce(docs[text_col], F.lit("")).alias("text"))
    lines = (source.where(F.col("id").isNotNull())
             .select("id", F.xxhash64("text").alias("version"), F.posexplode(text_lines(F.col("text"))).alias("pos", "line"))
             .select("id", "version", "pos", line_key(F.col("line")).alias("key"))
             .where(F.length("key") >= min_chars))
    first, second = hash128(F.col("key"))
    lines = saved(lines.select("id", "version", "pos", first.alias("h1"), second.alias("h2")), "lines")

    holders = lines.select("h1", "h2", "id").distinct()
    shared = (holders.groupBy("h1", "h2").agg(F.count("*").alias("n_docs"), F.max("id").alias("keeper"))
              .where(F.col("n_docs") >= min_docs).drop("n_docs"))
    dropped = (lines.join(saved(shared, "shared-lines"), ["h1", "h2"]).where(F.col("id") < F.col("keeper"))
               .groupBy("id", "version").agg(F.collect_set("pos").alias("dropped")))

    joined = (source.withColumn("version", F.xxhash64("text")).join(dropped, ["id", "version"], "left")
              .select("row", "text", "dropped", text_lines(F.col("text")).alias("lines")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    kept = F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    return joined.select(
        "row",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("kept_text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
