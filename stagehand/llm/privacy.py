"""Remove personal data and the terms that give it away.

Addresses and numbers with a fixed form are found by patterns. Other words of a text can
still reveal whom they belong to. How strongly is estimated from the corpus: the pointwise
mutual information of a word and a protected value over whole texts, divided by the
information of meeting both, is 1 for a word that occurs in the same texts as the value
and 0 for an unrelated one. Words above a threshold are removed wherever they stand in
texts that hold the value. Equal texts count once, so that copying does not change how
close a word and a value look.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, numbered, stored, with_text

LOCAL = r"A-Za-z0-9._%+-"
#: A search goes on where the last match ended, or starts where a run of characters does;
#: together with possessive repeats this keeps it linear in long runs.
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LETTER = r"[\p{L}\p{M}]"
SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total, i):
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return {"email": F.lit(True), "ip": value.rlike(rf"^{part}(?:\.{part}){{3}}$"),
            "card": F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False),
            "phone": F.length(digits).between(9, 15)}[kind]


def located(text: Column, matches: Column, pattern: str | Column, kind: str) -> Column:
    """``matches`` of ``pattern`` with their places in code points, from the gaps between them."""
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(acc, pair):
        begin = acc["at"] + pair["gap"]
        end = begin + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(acc["spans"], span).alias("spans"))

    pairs = F.zip_with(matches, F.slice(gaps, F.lit(1), F.size(matches)),
                       lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    return F.aggregate(pairs, start, add, lambda acc: acc["spans"])


def with_spans(texts: DataFrame) -> DataFrame:
    """Add ``spans``: the valid matches of all kinds in the order of PATTERNS, then by start."""
    none = F.array().cast(SPAN)

    def matches(kind: str) -> Column:
        found = F.regexp_extract_all("text", F.lit(PATTERNS[kind]), F.lit(0))
        return F.when(F.col("text").contains("@"), found) if kind == "email" else found

    def spans(kind: str) -> Column:
        # Places are worked out only for texts with a match.
        places = located(F.col("text"), F.col(f"_{kind}"), PATTERNS[kind], kind)
        return F.when(F.size(f"_{kind}") > 0, F.filter(places, lambda s: valid(kind, s["value"]))).otherwise(none)

    return (texts.withColumns({f"_{kind}": matches(kind) for kind in PATTERNS})
            .withColumn("spans", F.concat(*map(spans, PATTERNS))).drop(*(f"_{kind}" for kind in PATTERNS)))


def with_entities(texts: DataFrame) -> DataFrame:
    """Add ``spans``, ``entities`` (a hash of each protected value) and ``copy``, equal for equal texts."""
    plain = lambda s: F.when(s["kind"] == "email", F.lower(s["value"])).otherwise(F.regexp_replace(s["value"], "[^0-9.]", ""))
    return (with_spans(texts).withColumn("copy", F.xxhash64("text"))
            .withColumn("entities", F.array_distinct(F.transform("spans", lambda s: F.xxhash64(s["kind"], plain(s))))))


def distinct_words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(f"{LETTER}++"), F.lit(0)))


def texts_with_words(texts: DataFrame) -> DataFrame:
    """``word, with_word``: how many different texts hold each word, from ``row, text, copy``.

    Rows are counted inside their task, so that no row for each text and word is moved;
    what the later copies of a text add is then taken off through one of its rows.
    """
    copied = stored(texts.groupBy("copy").agg(F.min("row").alias("row"), (1 - F.count("*")).alias("n")).where("n < 0")
                    .select("row", "n"), "privacy-copied")
    word = F.explode(distinct_words(F.col("text"))).alias("word")
    counts = lambda rows: rows.select(word, "n").groupBy("word").agg(F.sum("n").alias("n"))
    return (counts(texts.withColumn("n", F.lit(1).cast("long"))).union(counts(texts.join(copied, "row")))
            .groupBy("word").agg(F.sum("n").alias("with_word")))


def revealing_words(texts: DataFrame, threshold: float, least_texts: int) -> DataFrame:
    """``entity, word``: the words that disclose a protected value, from ``row, text, copy, entities``."""
    total = texts.select("copy").distinct().count()

    def close(joint, entity, word):
        """Whether the normalised information reaches the threshold; rises with ``joint``."""
        both, apart = F.log(joint), F.log(entity) + F.log(word)
        needed = (1 + threshold) * both + (1 - threshold) * F.log(F.lit(total)) + 1e-9
        return (needed >= apart) & (both + F.log(F.lit(total)) > apart + 1e-9)

    holders = (texts.where(F.size("entities") > 0).groupBy("copy").agg(F.min(F.struct("row", "entities")).alias("x"))
               .select("x.row", F.explode("x.entities").alias("entity")))
    known = holders.groupBy("entity").agg(F.count("*").alias("with_entity")).where(F.col("with_entity") >= least_texts)
    holders = stored(holders.join(known, "entity"), "privacy-holders")
    words = stored(texts.join(holders.select("row").distinct(), "row")
                   .select("row", F.explode(distinct_words(F.col("text"))).alias("word")), "privacy-words")
    # Texts that hold a value give a lower bound for the texts with a word. With it, most
    # words are too frequent or too rare for a value before the two are ever paired.
    seen = words.groupBy("word").agg(F.count("*").alias("seen")).where(F.col("seen") >= least_texts)
    possible = close(F.least("seen", "with_entity"), F.col("with_entity"), F.col("seen"))
    pairs = (words.join(seen, "word").join(holders, "row").where(possible)
             .groupBy("entity", "word", "with_entity", "seen").agg(F.count("*").alias("joint"))
             .where((F.col("joint") >= least_texts) & close(F.col("joint"), F.col("with_entity"), F.col("seen"))))
    pairs = stored(pairs, "privacy-pairs")
    return (pairs.join(texts_with_words(texts), "word").where(close(F.col("joint"), F.col("with_entity"), F.col("with_word")))
            .select("entity", "word"))


def find_private(docs: DataFrame, threshold: float = 0.8, least_texts: int = 3, text_col: str = "text") -> DataFrame:
    """``rec, text, spans, terms``: the input row, its text, personal data and revealing terms.

    Spans count code points from 0, ends excluded. A term is a whole word of any length,
    outside the spans, that shares at least ``least_texts`` different texts with a value of
    this text and reaches ``threshold``. Missing and empty texts have none; repeated rows
    stay; an empty table gives no rows.
    """
    texts = numbered(docs, "privacy", text_col, with_entities)
    revealing = stored(revealing_words(texts, threshold, least_texts), "privacy-revealing")
    # Stored, so that its size is known and a small table need not move the texts.
    words = stored(texts.select("row", F.explode("entities").alias("entity")).join(revealing, "entity")
                   .groupBy("row").agg(F.array_join(F.array_sort(F.collect_set("word")), "|").alias("words")), "privacy-rows")
    found = with_text(texts.select("row", "rec", "spans").join(words, "row", "left"), text_col)
    pattern = F.concat(F.lit(f"(?iu)(?<!{LETTER})(?:"), "words", F.lit(f")(?!{LETTER})"))
    places = located(F.col("text"), F.regexp_extract_all("text", pattern, F.lit(0)), pattern, "term")
    outside = lambda term: ~F.exists("spans", lambda s: (s["start"] < term["end"]) & (term["start"] < s["end"]))
    terms = F.when(F.col("words").isNotNull(), F.filter(places, outside)).otherwise(F.array().cast(SPAN))
    return found.select("rec", "text", "spans", terms.alias("terms"))


def sanitise(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with personal data generalised to its kind and revealing terms removed.

    All rows and columns stay; texts without personal data are unchanged.
    """
    found = find_private(docs, text_col=text_col, **options)
    ordered = found.withColumn("all", F.sort_array(F.transform(F.concat("spans", "terms"), lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind")))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(acc, span):
        end = -span["back"]
        between = F.substring(F.col("text"), acc["at"] + 1, span["start"] - acc["at"])
        mark = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        return F.when(span["start"] < acc["at"], F.struct(F.greatest(acc["at"], end).alias("at"), acc["parts"].alias("parts"))) \
            .otherwise(F.struct(end.alias("at"), F.concat(acc["parts"], F.array(between, mark)).alias("parts")))

    rest = lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(F.col("text"), acc["at"] + 1, F.length("text")))
    clean = F.when(F.size("all") == 0, F.col(f"rec.{text_col}")).otherwise(F.aggregate("all", start, add, rest))
    return ordered.select(*((clean if c == text_col else F.col(f"rec.`{c}`")).alias(c) for c in docs.columns))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data in all documents.

    ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``. ``base_sha256`` is the
    checksum of the pattern spans written as kind:start:end; ``spans`` also has the terms.
    """
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_private(documents(spark, folder)).select(
        "rec.doc_id", *map(count, PATTERNS), F.sha2(written(F.col("spans")), 256).alias("base_sha256"),
        written(F.concat("spans", "terms")).alias("spans"))
