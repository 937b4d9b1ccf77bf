"""Quality rules from each text and from how often its lines occur on its host.

Boilerplate such as menus and notices repeats over many documents of one host. Lines in
more documents of a host than a limit are removed, and a document that loses too much of
its text is rejected. Only hashes of lines are compared between documents; a text is
moved only where its cleaned version is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, numbered, with_text

GAP = r"[\x20\x09-\x0D]+"
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, GAP), lambda w: w != "")


def repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs at least twice, from (hash, place) in order."""
    same = lambda w, i: ((F.get(windows, i - 1)["hash"] == w["hash"]) | (F.get(windows, i + 1)["hash"] == w["hash"]))
    places = F.array_sort(F.transform(F.filter(windows, lambda w, i: F.coalesce(same(w, i), F.lit(False))),
                                      lambda w: w["place"]))
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    add = lambda acc, p: F.struct((acc["covered"] + p + WINDOW - F.greatest(p, acc["end"])).alias("covered"),
                                  (p + WINDOW).alias("end"))
    return F.aggregate(places, start, add, lambda acc: acc["covered"])


def line_key(host: Column, line: Column) -> Column:
    """The hash of a line within its host, regardless of case and gaps; missing for a line without words."""
    words = words_of(F.lower(line))
    return F.when(F.size(words) > 0, F.xxhash64(host, F.array_join(words, " ")))


def measure(texts: DataFrame, host: Column) -> DataFrame:
    """Add to ``texts`` its counts and ``lines``, the key and the number of words of each line with words."""
    split = texts.withColumns({
        "words": words_of(F.col("text")),
        "spoken": F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))})
    hashed = split.withColumn("ids", F.transform("words", lambda w: F.xxhash64(w)))
    runs = hashed.withColumn("runs", F.when(F.size("words") >= WINDOW, F.transform(
        F.slice("ids", F.lit(1), F.size("ids") - WINDOW + 1),
        lambda w, i: F.xxhash64(w, *(F.get("ids", i + k) for k in range(1, WINDOW))))))
    # Only texts with a repeated window need its places.
    sorted_runs = runs.withColumn("sorted", F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"),
        F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))))
    return sorted_runs.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("spoken") - F.size(F.array_distinct("spoken"))).cast("long"),
        "n_repeat_words": F.coalesce(repeated_words(F.col("sorted")), F.lit(0)).cast("long"),
        "lines": F.transform("spoken", lambda line: F.struct(
            line_key(host, line).alias("line"), F.size(words_of(line)).alias("words"))),
    }).drop("words", "spoken", "ids", "runs", "sorted")


def judge(docs: DataFrame, most_documents: int = 50, least_left: float = 0.5, least_words: int = 10,
          most_repeated: int = 20, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``rec, clean_text``, the counts of the text, ``words_left, base_failed, kept`` per row.

    ``rec`` is the input row. Lines found in more than ``most_documents`` documents of one
    host are boilerplate: ``clean_text`` is the text without them, with ``words_left``
    words. A text fails the base rules with fewer than ``least_words`` words or with more
    than ``most_repeated`` percent of them in repeated five-word windows. One that does not
    is kept if the share ``least_left`` of its words is left. A missing text has no words,
    fails and stays missing; documents without a host form one host; repeated rows count as
    documents; an empty table gives no rows.
    """
    host = F.col(f"rec.`{host_col}`").cast("string")
    measured = numbered(docs, "quality", text_col, lambda texts: measure(texts, host)).drop("text")
    keys = measured.select(F.explode(F.array_distinct("lines")).alias("x")).groupBy("x.line")
    frequent = keys.agg(F.count("*").alias("documents")).where(F.col("documents") > most_documents).select("line")
    removed = (measured.select("row", F.explode("lines").alias("x")).select("row", "x.*").join(frequent, "line")
               .groupBy("row").agg(F.sum("words").alias("lost"), F.collect_set("line").alias("removed")))
    judged = with_text(measured.drop("lines").join(removed, "row", "left"), text_col)
    left = F.filter(F.split("text", "\n", -1),
                    lambda line: ~F.coalesce(F.array_contains("removed", line_key(host, line)), F.lit(False)))
    clean = F.when(F.col("removed").isNull(), F.col(f"rec.`{text_col}`").cast("string")).otherwise(F.array_join(left, "\n"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    words_left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    kept = ~failed & (words_left >= least_left * F.col("n_words"))
    # One projection, so that a text nobody reads is left out before the join.
    return judged.select("rec", clean.alias("clean_text"), *COUNTS, words_left.alias("words_left"),
                         failed.alias("base_failed"), kept.alias("kept"))


def remove_boilerplate(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, in their own columns and without boilerplate lines."""
    kept = judge(docs, text_col=text_col, **options).where("kept")
    return kept.select(*((F.col("clean_text") if c == text_col else F.col(f"rec.`{c}`")).alias(c) for c in docs.columns))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, and its words outside boilerplate lines."""
    return judge(documents(spark, folder)).select("rec.doc_id", *COUNTS, "base_failed", "kept", "words_left")
