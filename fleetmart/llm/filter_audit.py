"""What filters remove alone, together and in every order.

A filter marks the documents that fail it. Which of them it removes in a run
depends on the filters before it. The sets of filters already applied are the
states of a lattice, and applying one more filter is an edge. Documents are counted
once by the filters that they fail; from these counts each edge gets the documents
that it removes. The orders that reach a state and those that lead on from it are
counted forward and backward over the lattice. Their product weights an edge for the
Shapley sum, and each order's steps are read from the same edges.

A null text is empty, a null language is the part ''. Of rows with the same text the
one with the least ``doc_id`` is the original, rows without ``doc_id`` coming last; if
the least one is repeated too, one of its rows is. Several labels of a document
count together. Without documents there are no rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmart.llm.text import documents

#: A text fails these if ... it is short, it repeats its words, it shouts, it holds marks of code or tables.
TEXT_FILTERS: dict[str, Callable[[Column, Column], Column]] = {
    "A": lambda text, words: F.size(words) < 100,
    "B": lambda text, words: 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
    "C": lambda text, words: 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
    "D": lambda text, words: text.rlike("[#$%&*|]"),
}
#: And this one if an earlier document has the same text.
COPY_FILTER = "E"
MEASURES = ("documents", "good", "toxic")
_LAST = (1 << 63) - 1


def lattice_edges(filters: Sequence[str]) -> list[dict]:
    """All steps from a set of applied filters to a set with one more.

    ``state`` and ``bit`` say which filters came before and which is applied, ``ways`` how many
    orders take the step, and ``orders`` which. There are as many orders as permutations, so this is for a few filters.
    """
    full = (1 << len(filters)) - 1
    bits = [1 << place for place in range(len(filters))]
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(full + 1):
        for bit in bits:
            if not state & bit:
                reaching[state | bit] += reaching[state]
    for state in reversed(range(full)):
        leaving[state] = sum(leaving[state | bit] for bit in bits if not state & bit)
    taken: dict[tuple[int, int], list[str]] = {}
    for order in permutations(range(len(filters))):
        state = 0
        for place in order:
            taken.setdefault((state, bits[place]), []).append("".join(filters[i] for i in order))
            state |= bits[place]
    return [{"state": state, "bit": bit, "filter": filters[bits.index(bit)], "ways": reaching[state] * leaving[state | bit],
             "orders": orders} for (state, bit), orders in sorted(taken.items())]


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` (language) and ``failed`` (a bit for each filter), with those labelled good and toxic."""
    marks = labels.groupBy("doc_id").agg(*[F.max(F.coalesce((F.col(label) == 1).cast("long"), F.lit(0))).alias(name)
                                           for label, name in (("quality", "good"), ("toxic", "toxic"))])
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    bits = [F.when(fails(text, words), 1 << place).otherwise(0) for place, fails in enumerate(TEXT_FILTERS.values())]
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), sum(bits, F.lit(0)).alias("failed"),
                       F.unhex(F.md5(text)).alias("digest")).join(marks, "doc_id", "left")
    # Copies collapse before they are shuffled; the original then is in one of a few rows for each text.
    groups = (rows.fillna(0, ["good", "toxic"]).groupBy("digest", "failed", "part", "good", "toxic")
              .agg(F.count("*").alias("documents"), F.coalesce(F.min("doc_id"), F.lit(_LAST)).alias("first")))
    own = F.struct("first", "part", "good", "toxic")
    original = (own == F.min(own).over(Window.partitionBy("digest"))).cast("long")
    copy = 1 << len(TEXT_FILTERS)
    split = groups.withColumn("original", original).select("part", "good", "toxic", F.explode(F.array(
        F.struct("failed", F.col("original").alias("documents")),
        F.struct((F.col("failed") + copy).alias("failed"), (F.col("documents") - F.col("original")).alias("documents")))).alias("cell"))
    number = F.col("cell.documents")
    return split.groupBy("part", F.col("cell.failed").alias("failed")).agg(
        F.sum(number).alias("documents"), *[F.sum(number * F.col(name)).alias(name) for name in ("good", "toxic")])


def audit(counts: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Every step of every order of ``filters``, for each part of ``counts`` (part, failed, documents, good, toxic).

    ``counts`` has one row for each part and set of failed filters. ``kept`` documents are left after the step and
    ``removed`` ones go in it; ``redundant`` ones fail its filter but went before, ``unique_fails`` fail no other.
    ``shapley`` is what the filter removes over all orders together.
    """
    kind = "array<struct<state:int,bit:int,filter:string,ways:bigint,orders:array<string>>>"
    edges = F.from_json(F.lit(json.dumps(lattice_edges(filters))), kind)
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", *MEASURES)).alias("cells"))
    steps = parts.select("part", "cells", F.inline(edges))
    state, bit = F.col("state"), F.col("bit")

    def total(name: str, counted: Callable[[Column], Column]) -> Column:
        return F.aggregate(F.filter("cells", lambda c: counted(c["failed"])), F.lit(0).cast("long"), lambda a, c: a + c[name])

    def goes(failed: Column) -> Column:
        return failed.bitwiseAND(state.bitwiseOR(bit)) == bit

    measured = steps.select(
        "part", "filter", "ways", "orders", (F.bit_count("state") + 1).alias("step"),
        total("documents", lambda failed: failed.bitwiseAND(state.bitwiseOR(bit)) == 0).alias("kept"),
        total("documents", goes).alias("removed"),
        total("documents", lambda failed: (failed.bitwiseAND(bit) != 0) & (failed.bitwiseAND(state) != 0)).alias("redundant"),
        total("documents", lambda failed: failed == bit).alias("unique_fails"),
        total("good", goes).alias("good_lost"), total("toxic", goes).alias("toxic_lost"))
    shapley = F.sum(F.col("ways") * F.col("removed")).over(Window.partitionBy("part", "filter"))
    return measured.withColumn("shapley", shapley).select(
        "part", F.explode("orders").alias("filter_order"), "step", "filter", "kept", "removed", "redundant",
        "unique_fails", "good_lost", "toxic_lost", "shapley")


def document_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How five quality filters act on the documents of each language, in all 120 orders."""
    counts = count_failures(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet"))
    return audit(counts, [*TEXT_FILTERS, COPY_FILTER])
