"""Quality rules: word and repetition counts of each document, and lines that a host repeats on most pages.

Lines, with case and outer blanks removed, are hashed and counted per host by
the distinct texts that hold them, so exact copies of a document count once.
Lines over the host's limit (navigation, notices, slogans) don't count as
content, and a document of which too little is left without them is rejected.

Null texts have no words and fail for being too short. Documents without a
source are counted together as one host. Repeated rows get the same result each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm.text import documents

WINDOW = 5
LEAST_WORDS = 10
#: Percent of a document's words that may lie in repeated windows.
MOST_REPEATED = 20
#: A line is frequent from this many distinct texts of its host on, if they are also this share of all.
FREQUENT_TEXTS, FREQUENT_SHARE = 20, 0.1
#: Share of a document's characters that must be left without frequent lines.
LEAST_LEFT = 0.25

_BLANKS = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, _BLANKS), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of ``WINDOW`` words that occur twice or more."""

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(placed, lambda p: F.filter(
            p, lambda x, k: (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"])))
        places = F.array_sort(F.transform(again, lambda x: x["i"]))
        # Windows start in ascending order; each adds the words behind the end of the one before.
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
        return F.aggregate(places, start, lambda a, i: F.struct(
            (a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n"), (i + WINDOW).alias("end")))["n"]

    def of_hashes(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                              lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))

    return F.when(F.size(words) > WINDOW, let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)).otherwise(0).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``text_hash`` and the word, symbol, line and repetition counts of each document."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    counted = docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"), words_of(text).alias("words"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    return counted.select(
        "doc_id", "source", "text_hash", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols", "n_dup_lines",
        repeated_words(F.col("words")).alias("n_repeat_words"))


def document_lines(docs: DataFrame) -> DataFrame:
    """A row for each line with a word: its hash, its place in the document and its characters."""
    lines = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")))
    plain = F.btrim(F.lower("col"), F.lit(" \t\n\x0b\x0c\r"))
    return (lines.select("doc_id", "source", "text_hash", "pos", plain.alias("line")).where(F.length("line") > 0)
            .withColumns({"chars": F.length("line"), "line": F.xxhash64("line")}))


def frequent_lines(docs: DataFrame) -> DataFrame:
    """``source`` and ``line`` hash of the lines that too many distinct texts of a host share."""
    lines = document_lines(docs).select("source", "line", "text_hash")
    counts = lines.distinct().groupBy("source", "line").agg(F.count("*").alias("texts"))
    hosts = (docs.select(F.col("source").alias("host"), F.xxhash64("text").alias("text_hash")).distinct()
             .groupBy("host").agg(F.count("*").alias("all_texts")))
    often = counts.where(F.col("texts") >= FREQUENT_TEXTS)
    return (often.join(hosts, F.col("source").eqNullSafe(F.col("host")))
            .where(F.col("texts") >= FREQUENT_SHARE * F.col("all_texts")).select("source", "line"))


def apply_rules(docs: DataFrame) -> DataFrame:
    """The counts of each document of ``docs`` (doc_id, text, source), ``base_failed`` and whether it is ``kept``."""
    docs = docs.select("doc_id", "text", "source")
    key = ("doc_id", "source", "text_hash")
    often = frequent_lines(docs).select(F.col("source").alias("host"), F.col("line").alias("often"))
    lines = document_lines(docs)
    removed = (lines.join(often, (F.col("line") == F.col("often")) & F.col("source").eqNullSafe(F.col("host")))
               .groupBy(*key, "pos").agg(F.max("chars").alias("chars"))  # repeated rows count once
               .groupBy(*key).agg(F.sum("chars").alias("removed"))
               .select(*[F.col(c).alias(f"_{c}") for c in key], "removed"))
    counts = measure(docs)
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    # Blanks between words go with the words here, so what is left is no less than it seems.
    spaced = F.col("word_chars") + F.col("n_words")
    left = spaced - F.coalesce("removed", F.lit(0)) >= LEAST_LEFT * spaced
    return (counts.join(removed, same[0] & same[1] & same[2], "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & left).alias("kept")))


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The counts and the verdict of the quality rules for every document."""
    return apply_rules(documents(spark, source_dir))
