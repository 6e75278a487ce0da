"""Lines that many documents share, such as menus, licences and legal notes, kept in one document only.

Lines are compared by a key: the line without white space at both ends, A-Z in
lower case. Keys are hashed to 128 bits, documents are counted per key, and a
document's remaining lines are put together again by their position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "\t\n\x0b\f\r "
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_keys(text: Column, min_chars: int) -> Column:
    """One entry per line: the hash of its key, or NULL where the key has fewer than min_chars characters."""
    stripped = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    return F.transform(stripped, lambda line: F.when(
        F.char_length(line) >= min_chars, F.md5(F.translate(line, UPPER, LOWER))))


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Per row: doc_id, text (what is left), n_lines (before dropping) and n_dropped.

    A line whose key has min_chars characters or more and stands in min_docs
    documents or more is dropped everywhere but in the document with the
    largest id that holds it; there every repetition stays. Null and empty texts
    have one empty line. Each row counts as a document, also when ids repeat:
    rows that share the largest id all keep the line, and a null id is smaller
    than any other. Other columns of `docs` are not read.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    # Rows are told apart by id and text, so repeated ids don't mix their positions. The hash is
    # taken before lines are exploded: after it, each line would hash the whole text again.
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    keys = line_keys(F.col("text"), min_chars)
    common = (texts.select("doc_id", F.explode(F.array_distinct(keys)).alias("key")).where("key IS NOT NULL")
              .groupBy(F.unhex("key").alias("key")).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
              .where(F.col("n_docs") >= min_docs).select("key", "keeper"))
    places = (texts.select("doc_id", "text_hash", F.posexplode(keys).alias("position", "key"))
              .where("key IS NOT NULL").withColumn("key", F.unhex("key")))
    dropped = (places.join(common, "key").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"))
               .agg(F.sort_array(F.collect_set("position")).alias("dropped")))
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text"))
    # The lists are much smaller than the texts, so they are the side held in memory.
    found = texts.join(dropped.hint("shuffle_hash"), same, "left")
    lines = F.split("text", "\n")
    return found.select("doc_id", F.when(F.col("dropped").isNull(), F.col("text"))
                        .otherwise(F.array_join(_without(lines, F.col("dropped")), "\n")).alias("text"),
                        F.size(lines).cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def _without(lines: Column, positions: Column) -> Column:
    """The lines with NULL at the given positions (ascending, from 0), in time linear in their number.

    The positions are written out as one letter a line, 'd' where it is dropped.
    """
    before = lambda i: F.coalesce(F.get(positions, i - 1), F.lit(-1))
    letters = F.transform(positions, lambda p, i: F.concat(F.repeat(F.lit("k"), p - before(i) - 1), F.lit("d")))
    return F.zip_with(lines, F.split(F.array_join(letters, ""), ""),
                      lambda line, letter: F.when(letter == "d", None).otherwise(line))
