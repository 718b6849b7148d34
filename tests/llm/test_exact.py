"""Operators with an exact answer, against brute force over small made-up texts and odd rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from fleetmart.llm import privacy, repeats, rules, similar, tokens, urls

SCHEMA = "doc_id long, text string, source string, entry string, hash long"


def rows(texts):
    """Rows with columns whose names the operators use themselves, too."""
    return [(i, text, "a" if i % 3 else None, "x", 1) for i, text in enumerate(texts)]


def prose(draw, words, names=400):
    return " ".join(f"w{draw.randrange(names)}" for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, repeated lines, empty and null ones."""
    draw = random.Random(3)
    base, passage = prose(draw, 300), prose(draw, 70)
    near = []
    for changes in (1, 2, 5, 12, 25):
        words = base.split()
        for place in draw.sample(range(300), changes):
            words[place] = "changed"
        near.append(" ".join(words))
    return [prose(draw, 200), base, base, *near, prose(draw, 40) + " " + passage + " " + prose(draw, 60), None, "", " \t\n",
            passage, "one", "One", "a b c", "x\x1cy \x0b z", "word " * 80, "word " * 60, prose(draw, 120) + "\n" + passage,
            "line one is here\nline one is here\nmore | text # here", "é" * 3000, prose(draw, 5000), None]


def shingles(text):
    words = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()).split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("part", [similar.PART_SHINGLES, 500])
def test_similar_groups(spark, texts, monkeypatch, part):
    monkeypatch.setattr(similar, "PART_SHINGLES", part)
    sets, group, links = [shingles(t) for t in texts], list(range(len(texts))), [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = similar.group_similar(spark.createDataFrame(rows(texts), SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(i, len(sets[i]), group[i], links[i]) for i in range(len(texts))]


def without_repeats(texts):
    """What ``remove_repeats`` is to return, by comparing all windows."""
    first, expected = {}, []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at:at + 50]), i) < i:
                gone.update(range(at, at + 50))
        expected.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return expected


@pytest.mark.parametrize("most", [repeats.MOST_IN_REFERENCE, 1])
def test_repeated_passages(spark, texts, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_IN_REFERENCE", most)
    expected = without_repeats(texts)
    found = repeats.remove_repeats(spark.createDataFrame(rows(texts), SCHEMA)).collect()
    assert sorted(map(tuple, found)) == expected
    assert sum(e[2] for e in expected) > 500


@pytest.mark.parametrize("most", [repeats.MOST_IN_REFERENCE, 1])
def test_repeats_of_near_copies_changed_at_different_places(spark, monkeypatch, most):
    """The third copy's words all lie in windows of the first two, but the fourth repeats a window only the third has."""
    monkeypatch.setattr(repeats, "MOST_IN_REFERENCE", most)
    draw, texts = random.Random(8), []
    for _ in range(40):
        base = prose(draw, 100, 10 ** 6).split()
        for places in ((60,), (39,), (), (10, 75)):
            texts.append(" ".join("changed" if k in places else word for k, word in enumerate(base)))
    found = repeats.remove_repeats(spark.createDataFrame(rows(texts), SCHEMA)).collect()
    assert sorted(map(tuple, found)) == without_repeats(texts)


def test_rules(spark, texts):
    found = {r["doc_id"]: r for r in rules.apply_rules(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} if len(words) < 500 else set()
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_dup_lines"], found[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert found[i]["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_documents_of_frequent_lines_are_rejected(spark):
    draw = random.Random(5)
    notice = "this page needs a newer browser to show all of its parts"
    docs = [(i, notice + "\n" + prose(draw, 40), "host") for i in range(60)] + [(99, notice + "\nok", "host")]
    found = rules.apply_rules(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    assert [r["doc_id"] for r in found if not r["kept"]] == [99]


def test_token_round_trip(spark, texts):
    path = tokens.default_rank_file()
    library = tiktoken.Encoding("all", pat_str=tokens.PATTERN, mergeable_ranks=tokens.read_ranks(path), special_tokens={})
    more = [*texts, "don't ½ Ⅷ \x85 <|endoftext|>", "日本語😀 ", "x" * 500]
    docs = spark.createDataFrame(rows(more), SCHEMA)
    for row in tokens.decode(tokens.encode(docs, path), path).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()


def test_next_task_knows_the_pieces_of_the_last(monkeypatch):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"ab": 256}
    batch = pa.RecordBatch.from_pydict({"text": ["abab abba", None]})
    first = [part.to_pydict() for part in tokens._encoded(iter([batch]), ranks)]
    monkeypatch.setattr(tokens.Encoder, "learn", lambda self, pieces: pytest.fail(f"merged again: {pieces}"))
    assert [part.to_pydict() for part in tokens._encoded(iter([batch]), dict(ranks))] == first
    assert first[0]["ids"] == [np.array([256, 256, 32, 256, 98, 97], "<u4").tobytes(), b""]


def test_workers_forget_their_encoder_with_other_work(spark):
    """The memory of known pieces is free once a Python worker turns to another task."""
    def kept(batches):
        yield pa.RecordBatch.from_pydict({"n": [len(tokens._KEPT) + 0 * sum(batch.num_rows for batch in batches)]})

    assert tokens.encode(spark.range(64, numPartitions=16).selectExpr("id AS doc_id", "concat('abba ', id) AS text")).count() == 64
    found = spark.range(64, numPartitions=32).mapInArrow(kept, "n long").collect()
    assert [row["n"] for row in found] == [0] * 32


def test_very_long_texts_keep_their_tokens(spark):
    """A text of 30 MB is worked through in parts."""
    path = tokens.default_rank_file()
    library = tiktoken.Encoding("all", pat_str=tokens.PATTERN, mergeable_ranks=tokens.read_ranks(path), special_tokens={})
    text = "it's a  long\ntext, with 12 words ¡é! \n " * 750_000
    row = tokens.round_trip(spark.createDataFrame([(1, text)], "doc_id long, text string")).selectExpr(
        "octet_length(ids) AS n", "sha2(ids, 256) AS digest", "decoded = encode(text, 'UTF-8') AS same").first()
    expected = np.array(library.encode_ordinary(text), "<u4").tobytes()
    assert row["same"] and row["n"] == len(expected) and row["digest"] == hashlib.sha256(expected).hexdigest()


def test_pipeline_stages_keep_other_columns(spark):
    docs = spark.createDataFrame([(1, "mail jo@mail.example.com", "a", "b")], "doc_id long, text string, spans string, decoded string")  # made up
    redacted = privacy.redact(docs, privacy.SpanJudge())
    assert tuple(redacted.first()) == (1, "mail [EMAIL]", "a", "b")
    row = tokens.add_tokens(spark, redacted, "").first()
    assert (row["spans"], row["decoded"], row["round_trip"]) == ("a", "b", True)


def test_logs_full_of_addresses():
    """The spans of a made-up log with 50,000 IP addresses are found in seconds."""
    text = "\n".join(f"10.{i % 200}.{i // 200 % 200}.7 GET {i}" for i in range(50_000))
    plain = privacy.plain_spans(text)
    begin = time.monotonic()
    assert len(plain["ip"]) == 50_000
    free = privacy.free_proposals(text, plain)
    assert time.monotonic() - begin < 60
    taken = [span for spans in plain.values() for span in spans]
    some = free[:200]
    assert all(end <= a or b <= start for _, start, end in some for a, b in taken)


def test_plain_private_spans():
    """Against the patterns as they read, on made-up strings of the characters that matter."""
    email, ip = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    draw = random.Random(2)
    for letters in ("ab@.-_ 1", "1234 -.+()5", "0129.. ", "@.a_%é"):
        for _ in range(3000):
            text = "".join(draw.choice(letters) for _ in range(draw.randint(0, 40)))
            found = privacy.plain_spans(text)
            assert found["email"] == [m.span() for m in email.finditer(text)]
            assert found["ip"] == [m.span() for m in ip.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
    assert privacy.plain_spans("pay 4111 1111 1111 1111, not 4111 1111 1111 1112") == {  # a made-up card number
        "email": [], "ip": [], "card": [(4, 23)], "phone": []}


def test_redaction(spark):
    text = "write to jo@mail.example.com or call +1 (605) 555-0100 now"  # made up
    docs = spark.createDataFrame([(1, text, len(text)), (2, None, None), (3, "nothing", 7)], "doc_id long, text string, n_chars long")
    found = {r["doc_id"]: tuple(r) for r in privacy.redact(docs, privacy.SpanJudge()).collect()}
    clean = "write to [EMAIL] or call [PHONE] now"
    assert found == {1: (1, clean, len(clean)), 2: (2, None, None), 3: (3, "nothing", 7)}


def test_redaction_of_overlapping_spans(spark):
    """A made-up address that holds another one: nothing of either stays."""
    docs = spark.createDataFrame([(1, "é jo@10.0.0.1.example.com, 10.0.0.2 10.0.0.3")], "doc_id long, text string")
    assert privacy.redact(docs, privacy.SpanJudge()).first()["text"] == "é [EMAIL], [IP] [IP]"


def test_url_rules(spark):
    pages = [(1, "https://Shop.Example.ORG/es/1"), (2, "http://a.org?x"), (3, None), (4, "no url"), (5, "http://b.com/de/3#x"),
             (6, "http://example.org/en/17"), (7, "http://xorg/"), (8, "x://a.org:80/")]
    found = {r["page_id"]: tuple(r)[2:] for r in urls.judge(spark.createDataFrame(pages, "page_id long, url string")).collect()}
    assert found[1] == ("shop.example.org", "/es/1", "example.org/es/", "block")
    assert found[2][:3] == ("a.org", "", None)
    assert found[3] == found[4] == ("", "", None, "allow")
    assert found[5] == ("b.com", "/de/3", "com/de/", "block")
    assert found[6][2:] == ("example.org/en/1", "block")
    assert found[7][2] is None and found[8][2] is None


def test_mined_url_rules(spark):
    """Against all combinations of up to three parts, on made-up URLs; at equal confidence and support a block wins."""
    draw = random.Random(11)
    judged = [(sorted(draw.sample("abcdef", draw.randint(1, 4))), draw.choice(["allow", "block", "block"])) for _ in range(60)]
    judged += [(["a", "x", "y"], "block")] * 20 + [(["b", "z"], "allow")] * 20
    sure = {}
    for size in (1, 2, 3):
        for parts in itertools.combinations("abcdefxyz", size):
            verdicts = [v for own, v in judged if set(parts) <= set(own)]
            for verdict in ("allow", "block"):
                if verdicts and verdicts.count(verdict) >= max(0.05 * len(judged), 0.8 * len(verdicts)):
                    sure[parts, verdict] = (verdicts.count(verdict) / len(verdicts), verdicts.count(verdict) / len(judged))
    rules = urls.mine_rules(spark.createDataFrame(judged, "parts array<string>, verdict string"), 0.05, 0.8)
    assert rules and all(sure[tuple(sorted(r.parts)), r.verdict] == pytest.approx((r.confidence, r.support)) for r in rules)
    asked = [list(parts) for size in (1, 2, 3) for parts in itertools.combinations("abcdefxyz", size)]
    found = spark.createDataFrame([(p,) for p in asked], "parts array<string>").withColumn("verdict", urls.mined_verdict(rules)).collect()
    together = {"x": {"x", "y"}, "y": {"x", "y"}}  # parts that only come together count as one
    for row in found:
        fitting = [(value, v) for (parts, v), value in sure.items()
                   if set().union(*(together.get(p, {p}) for p in parts)) <= set(row["parts"])]
        best = max(fitting, default=((0, 0), None))
        assert row["verdict"] == best[1] or best[0][0] == max(value[0] for value, v in fitting if v == row["verdict"])


def test_urls_that_share_a_long_path(spark):
    """Made-up URLs with 40 parts in common; without merging these there would be 2 ** 40 combinations."""
    path = "/".join(f"part{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(40))
    pages = [(i, f"http://example.org/es/{path}/{i}") for i in range(300)] + [(999, f"http://other.net/es/{path}/x"), (1000, "http://other.net/")]
    found = {r["page_id"]: r["verdict"] for r in urls.judge(spark.createDataFrame(pages, "page_id long, url string")).collect()}
    assert found[5] == "block" and found[1000] == "allow"


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for run in (similar.group_similar, repeats.remove_repeats, rules.apply_rules, lambda d: tokens.decode(tokens.encode(d))):
        assert run(docs).collect() == []
    assert urls.judge(spark.createDataFrame([], "page_id long, url string")).collect() == []
