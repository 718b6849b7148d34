"""Find and redact personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks (Luhn digits, number ranges) find the plain cases;
these always count. Loose generators then propose further, overlapping spans,
such as addresses with "at" spelled out or numbers in national form. Boosted trees
judge how much a proposal and its surroundings look like the plain cases. They are
fitted on a bounded sample of documents, with the plain cases as examples, and a
span is added from a threshold on at which nearly all held-out proposals of its
kind are plain cases.

Null and empty texts hold nothing. Positions count code points, ends exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetmart.llm.boosting import BoostedTrees, fit_trees
from fleetmart.llm.text import bounded_sample, documents, slices

KINDS = ("email", "ip", "card", "phone")
#: Documents that the trees are fitted on at most (about).
SAMPLE_ROWS = 20_000
#: Share of plain cases among held-out proposals from which a span is added.
LEAST_SURE = 0.95

Span = tuple[int, int]

_LOCAL = "A-Za-z0-9._%+-"
_ADDRESS = rf"[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL, _EMAIL_HERE = re.compile(rf"(?<![{_LOCAL}]){_ADDRESS}"), re.compile(_ADDRESS)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Loose forms, by the kind they are proposed as.
PROPOSALS = (
    ("email", re.compile(r"(?<![\w.+-])[\w.+-]{1,64}(?: ?@ ?| ?[\[(]at[\])] ?| at )[\w-]{1,64}(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]{1,32}){1,4}")),
    ("ip", re.compile(r"(?<![0-9])[0-9]{1,3}(?: ?[.,] ?[0-9]{1,3}){3}(?![0-9])")),
    ("card", re.compile(r"(?<![0-9])[0-9](?:[ .-]?[0-9]){11,19}(?![0-9])")),
    ("phone", re.compile(r"(?<![0-9])[+(]{0,2}[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])")),
)
_GROUP = re.compile("[0-9]+")
#: What every loose e-mail address without "@" holds, and the forms that plain ones are rewritten into as examples.
_SPELLED_AT = re.compile(r"(?: at |[\[(]at[\])] ?)[\w-]{1,64}(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]")
_AT, _DOT = (" [at] ", "[at]", " (at) ", "(at)", " @ "), (".", " dot ", " [dot] ", "(dot)")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others as on payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    at = 0
    while text.find("@", at) >= 0:
        # Right behind a match, an address may start within a run of its characters.
        found = (_EMAIL_HERE.match(text, at) if at else None) or _EMAIL.search(text, at)
        if not found:
            return
        yield found.span()
        at = found.end()


def plain_spans(text: str) -> dict[str, list[Span]]:
    """Spans of each kind by the strict patterns, leftmost first and without overlaps within a kind."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    found["email"] = list(_emails(text))
    for match in _CARD.finditer(text):  # any two digits in a row, so texts without them need no other look
        digits = re.sub("[ -]", "", match[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found["card"].append(match.span())
    if text.count(".") >= 3:
        found["ip"] = [m.span() for m in _IP.finditer(text)
                       if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    if "+" in text:
        found["phone"] = [m.span() for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _number_spans(form: re.Pattern, text: str) -> Iterator[Span]:
    """Spans of whole digit groups that have the loose ``form``: from each group on, one for each group it may end with.

    A number beside another one, or beside an address, so has a span of its own.
    """
    found = form.search(text)
    while found:
        start, end = found.span()
        ends = [group.end() for group in _GROUP.finditer(text, start, end)]
        yield from ((start, to) for to in ends if to == end or form.fullmatch(text, start, to))
        found = form.search(text, ends[0])


def proposals(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of all spans that the loose forms find; they may overlap."""
    address = "@" in text or _SPELLED_AT.search(text)
    return [(KINDS.index(kind), *span) for kind, form in PROPOSALS if kind != "email" or address
            for span in (_number_spans(form, text) if kind in ("card", "phone") else (m.span() for m in form.finditer(text)))]


def overlapping(spans: list[Span], start: int, end: int) -> list[Span]:
    """Those of ``spans`` that overlap a place; they are sorted and don't overlap each other."""
    first = bisect_right(spans, (start, start))
    first -= first > 0 and spans[first - 1][1] > start
    return spans[first:bisect_left(spans, (end, end))]


def is_plain(text: str, start: int, end: int, plain: list[Span]) -> bool:
    """Whether a proposal is one of the ``plain`` spans, but for marks at its edges."""
    return any(not any(map(str.isalnum, text[min(a, start):max(a, start)] + text[min(b, end):max(b, end)]))
               for a, b in overlapping(plain, start, end))


def describe(text: str, kind: int, start: int, end: int) -> list[float]:
    """Format and surroundings of a span, in numbers."""
    span, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 2]
    numbers = "" if KINDS[kind] == "email" else span  # digits in a host's name say nothing about an address
    digits = sum(map(str.isdigit, numbers))
    groups = re.findall("[0-9]+", numbers)
    word = before.split()[-1] if before.split() else ""
    name = re.match(r"[\w.+-]*", span)[0] if KINDS[kind] == "email" else ""
    return [kind, end - start, digits, len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
            span.count("."), span.count("-"), span.count(" "), span.count("("), span.count("@"), span[0] == "+",
            int(groups[0][0]) if groups else -1, before[-1:].isalnum(), before[-1:].isspace() or not before,
            after[:1].isalnum(), after[:1] in ".,-/" and after[1:].isdigit(), word.endswith(":"), len(word),
            after[1:].isdigit(), before.rstrip(" ()./-")[-1:].isdigit(), KINDS[kind] == "card" and passes_luhn("".join(groups)),
            len(name), name != "" and not name.isalpha(), span.count("[")]


def free_proposals(text: str, plain: dict[str, list[Span]]) -> list[tuple[int, int, int]]:
    """The proposals that overlap no plain span."""
    return [f for f in proposals(text) if not any(overlapping(spans, *f[1:]) for spans in plain.values())]


def rewritten(text: str, kind: str, span: Span, new: str, behind: str = "") -> list[tuple[list[float], float]]:
    """Examples from ``text`` with a plain case in the form ``new``, followed by ``behind``: only ``new`` as a whole is right."""
    before = text[max(0, span[0] - 40):span[0]]
    changed, right = before + new + behind + text[span[1]:span[1] + 8], (len(before), len(before) + len(new))
    found = [f for f in free_proposals(changed, plain_spans(changed))
             if f[0] == KINDS.index(kind) and f[1] < right[1] and right[0] < f[2]]
    return [(describe(changed, *f), float(f[1:] == right)) for f in found] if any(f[1:] == right for f in found) else []


def examples(text: str) -> list[tuple[list[float], float]]:
    """Descriptions of proposals in ``text``, and whether each is a plain case or one that was rewritten into a loose form."""
    plain = plain_spans(text)
    out = [(describe(text, *f), float(is_plain(text, *f[1:], plain[KINDS[f[0]]]))) for f in proposals(text)]
    for span in plain["phone"]:  # right before an address, which the strict pattern runs into
        out += rewritten(text, "phone", span, text[slice(*span)], " 192.0.2.1")
    for start, end in plain["email"]:
        name, host = text[start:end].split("@")
        if word := re.search(r"[^\W\d_]+(?=\W*$)", text[max(0, start - 40):start]):
            # Prose such as "look at example.com" names a site, not an address; in brackets, "at" always makes one.
            out += [(row, 0.0) for row, _ in rewritten(text, "email", (start, end), f"{word[0]} at {host}")]
            out += rewritten(text, "email", (start, end), word[0] + _AT[start % 5] + host.replace(".", _DOT[start % 4]))
        for at in (" at ", _AT[start % 5]):
            out += rewritten(text, "email", (start, end), name + at + host.replace(".", _DOT[start % 4 if at != " at " else 0]))
    return out


@dataclass
class SpanJudge:
    """The trees, and the least probability at which a proposal of each kind is taken."""

    trees: BoostedTrees | None = None
    least: dict[int, float] = field(default_factory=dict)

    def added(self, text: str, plain: dict[str, list[Span]]) -> list[tuple[str, int, int]]:
        """Proposed spans that are taken: the surest first, none that overlaps a plain or taken one."""
        if not self.least or not (found := free_proposals(text, plain)):
            return []
        sure = self.trees.predict(np.array([describe(text, *f) for f in found], float))
        taken: list[Span] = []
        out = []
        for p, (kind, start, end) in sorted(zip(-sure, found)):
            if -p >= self.least.get(kind, 2.0) and not overlapping(taken, start, end):
                insort(taken, (start, end))
                out.append((KINDS[kind], start, end))
        return out


def fit_judge(rows: np.ndarray, labels: np.ndarray, seed: int = 11) -> SpanJudge:
    """Fit the trees on half of the proposals and choose the thresholds on the other half."""
    if len(rows) < 40 or len(np.unique(labels)) < 2:
        return SpanJudge()
    order = np.random.default_rng(seed).permutation(len(rows))
    used, held = order[::2], order[1::2]
    judge = SpanJudge(fit_trees(rows[used], labels[used]))
    sure = judge.trees.predict(rows[held])
    for kind in range(len(KINDS)):
        own = held[rows[held, 0] == kind]
        scores = sure[rows[held, 0] == kind]
        down = np.argsort(-scores, kind="stable")
        right = np.cumsum(labels[own][down]) / np.arange(1, len(own) + 1)
        last = np.append(scores[down][1:] < scores[down][:-1], True) if len(own) else np.zeros(0, bool)
        if len(good := np.flatnonzero(last & (right >= LEAST_SURE))):
            judge.least[kind] = max(float(scores[down][good[-1]]), 0.5)
    return judge


def fit(docs: DataFrame, rows: int = SAMPLE_ROWS) -> SpanJudge:
    """Learn from about ``rows`` rows of ``docs`` (doc_id, text) what plain cases look like."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            out = [example for text in part.column("text").to_pylist() if text for example in examples(text)]
            yield pa.RecordBatch.from_arrays([pa.array([r for r, _ in out], pa.list_(pa.float64())),
                                              pa.array([y for _, y in out], pa.float64())], ["row", "label"])

    found = bounded_sample(docs.select("doc_id", "text"), "doc_id", rows).mapInArrow(
        extract, "row array<double>, label double").toPandas()
    if found.empty:
        return SpanJudge()
    found["order"] = [tuple(r) for r in found["row"]]
    found = found.sort_values(["order", "label"], kind="stable")
    return fit_judge(np.array(found["row"].tolist(), float), found["label"].to_numpy())


_SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                   T.StructField("end", T.IntegerType()), T.StructField("plain", T.BooleanType())]))


def find_private(docs: DataFrame, judge: SpanJudge, into: str = "spans") -> DataFrame:
    """``docs`` with spans: kind, start, end and whether a strict pattern found it, by kind and start.

    ``into`` names their column, which replaces one of the same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(judge)
    docs = docs.drop(into)

    def search(text: str | None) -> list[dict]:
        if not text:
            return []
        plain = plain_spans(text)
        found = [(KINDS.index(kind), *span, True) for kind, spans in plain.items() for span in spans]
        found += [(KINDS.index(kind), start, end, False) for kind, start, end in shared.value.added(text, plain)]
        return [{"kind": KINDS[k], "start": a, "end": b, "plain": p} for k, a, b, p in sorted(found)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))
        for part in slices(batches):
            spans = pa.array([search(text) for text in part.column("text").to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([*part.columns, spans], [*part.schema.names, into])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, _SPANS)]))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, judge: SpanJudge) -> DataFrame:
    """``docs`` with each private span of ``text`` replaced by its kind in brackets; ``n_chars``, if any, follows."""
    spans = F.col("private spans")
    # From the first span to the last, of those with the same start the longest first. Spans that overlap get one mark.
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], (-s["end"]).alias("back"), s["kind"])))
    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("upto"))
    done = F.aggregate(ordered, begin, lambda a, s: F.struct(
        F.when(s["start"] < a["upto"], a["text"]).otherwise(F.concat(
            a["text"], F.substring("text", a["upto"] + 1, s["start"] - a["upto"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).alias("text"),
        F.greatest(a["upto"], -s["back"]).alias("upto")),
        lambda a: F.concat(a["text"], F.substring("text", a["upto"] + 1, F.length("text"))))
    clean = find_private(docs, judge, "private spans").withColumn("text", F.when(F.size(spans) > 0, done).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return clean.select(docs.columns)


def private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = documents(spark, source_dir).select("doc_id", "text")
    plain = F.filter("spans", lambda s: s["plain"])
    counts = [F.expr(f"cast(size(filter(spans, s -> s.plain AND s.kind = '{kind}')) AS long) AS n_{kind}") for kind in KINDS]
    return find_private(docs, fit(docs)).select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"),
                                                listed(F.col("spans")).alias("spans"))


def redact_private(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` with personal data redacted; learns from ``docs`` themselves."""
    return redact(docs, fit(docs))
