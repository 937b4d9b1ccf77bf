"""Delete passages of whole lines that occurred earlier in the corpus.

Each document is a sequence of line ids. Prefix doubling names every run of 1, 2, 4, ...
lines by the names of its two halves, so equal runs of any length have equal names: a run
of ``n`` lines is named by the two runs of the largest power of two that cover it. Runs
with one name are an interval of the corpus' suffix array with ``n`` lines in common.
Every repeated run of ``min_words`` words or more is the union of shortest such runs, so
those are compared, and all but the first copy of each are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import documents, numbered, stored, with_text

WORD = r"[^\x20\x09-\x0D]"


def line_table(texts: DataFrame) -> DataFrame:
    """``row, at, seq, line, words``: lines with a word, by place in the text and among such lines."""
    spoken = F.filter(F.transform(F.split("text", "\n", -1), lambda line, at: F.struct(at.alias("at"), line.alias("line"))),
                      lambda x: x["line"].rlike(WORD))
    return (texts.select("row", F.posexplode(spoken).alias("seq", "x"))
            .select("row", "x.at", "seq", F.xxhash64("x.line").alias("line"),
                    F.size(F.filter(F.split("x.line", r"[\x20\x09-\x0D]+"), lambda w: w != "")).alias("words")))


def shortest_run(lines: Column, min_words: int) -> Column:
    """Lines from the first of ``lines`` on that make ``min_words`` words without a gap, else missing."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("n"), F.lit(True).alias("open"))

    def add(acc, line):
        goes_on = acc["open"] & (acc["words"] < min_words) & (F.abs(line["seq"] - lines[0]["seq"]) == acc["n"])
        return F.struct((acc["words"] + F.when(goes_on, line["words"]).otherwise(0)).alias("words"),
                        (acc["n"] + goes_on.cast("int")).alias("n"), goes_on.alias("open"))

    return F.aggregate(lines, start, add, lambda acc: F.when(acc["words"] >= min_words, acc["n"]))


def later_copies(texts: DataFrame, min_words: int) -> DataFrame:
    """``row, removed``: places of the lines to delete, for texts that have any."""
    lines = stored(line_table(texts), "repeats-lines")
    repeated = lines.groupBy("line").agg(F.count("*").alias("n")).where("n > 1").select("line")
    in_text = Window.partitionBy("row").orderBy("seq")
    named = lines.join(repeated, "line").withColumn("name0", F.col("line"))
    levels = max(min_words - 1, 1).bit_length()  # a run needs at most min_words lines
    for level in range(1, levels + 1):
        half = 2 ** (level - 1)
        other = F.first(f"name{level - 1}").over(in_text.rangeBetween(half, half))
        named = named.withColumn(f"name{level}", F.when(other.isNotNull(), F.xxhash64(f"name{level - 1}", other)))
    pair = F.struct("seq", "words")
    ahead = F.collect_list(pair).over(in_text.rowsBetween(0, min_words - 1))
    behind = F.reverse(F.collect_list(pair).over(in_text.rowsBetween(1 - min_words, 0)))
    named = stored(named.withColumns({"ahead": ahead, "behind": behind}).select(
        "row", "at", "seq", F.array(*(f"name{k}" for k in range(levels + 1))).alias("names"),
        shortest_run(F.col("ahead"), min_words).alias("ahead"), shortest_run(F.col("behind"), min_words).alias("behind")),
        "repeats-names")
    runs = (named.where("ahead is not null").select("row", "seq", F.col("ahead").alias("n"))
            .union(named.where("behind is not null").select("row", F.col("seq") - F.col("behind") + 1, "behind")).distinct())
    level = F.floor(F.log2("n")).cast("int")
    last_half = F.col("seq") + F.col("n") - F.pow(F.lit(2), level).cast("int")
    names = named.select("row", "seq", "names")
    keyed = (runs.join(names, ["row", "seq"]).withColumn("left", F.get("names", level)).drop("names")
             .withColumn("half", last_half)
             .join(names.select(F.col("row"), F.col("seq").alias("half"), F.col("names")), ["row", "half"])
             .select("row", "seq", "n", F.xxhash64("n", "left", F.get("names", level)).alias("run")))
    keyed = stored(keyed, "repeats-runs")
    first = keyed.groupBy("run").agg(F.min(F.struct("row", "seq")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    covered = (keyed.join(first, "run").where(F.struct("row", "seq") > F.col("first"))
               .select("row", F.explode(F.sequence("seq", F.col("seq") + F.col("n") - 1)).alias("seq")).distinct())
    return covered.join(named.select("row", "seq", "at"), ["row", "seq"]).groupBy("row").agg(F.collect_list("at").alias("removed"))


def remove_repeats(docs: DataFrame, min_words: int = 50, text_col: str = "text") -> DataFrame:
    """``docs`` without later copies of passages of whole lines with ``min_words`` words or more.

    The first copy, by place in the table, stays; a passage can be repeated within one
    document too. Rows that lose all their lines with words are removed; all other rows
    keep their columns, and texts without such copies, missing and empty ones included,
    are unchanged.
    """
    texts = numbered(docs, "repeats", text_col)
    joined = with_text(texts.drop("text").join(later_copies(texts, min_words), "row", "left"), text_col)
    left = F.filter(F.split("text", "\n", -1), lambda line, at: ~F.array_contains("removed", at))
    text = F.when(F.col("removed").isNull(), F.col(f"rec.`{text_col}`")).otherwise(F.array_join(left, "\n"))
    return (joined.withColumn("text", text).where(F.col("removed").isNull() | F.col("text").rlike(WORD))
            .select(*((F.col("text") if c == text_col else F.col(f"rec.`{c}`")).alias(c) for c in docs.columns)))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without later copies of passages of 50 words or more."""
    return remove_repeats(documents(spark, folder))
