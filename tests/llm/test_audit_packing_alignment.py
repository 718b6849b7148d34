"""Filter audit, packing and token alignment, against brute force over small made-up texts and odd rows."""

from __future__ import annotations

import collections
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetmart.llm import alignment, filter_audit, packing, tokens, word_memory
from tests.conftest import data_dir

#: With columns whose names the operators use themselves, too.
SCHEMA = "doc_id long, text string, lang string, piece string, links long, part string"


def table(spark, texts):
    return spark.createDataFrame([(i, text, (None, "", "en", "fr")[i % 4], "x", 1, "y") for i, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, white space of all kinds, special tokens as text, other scripts, and long ones."""
    draw = random.Random(6)
    words = ["the", "Cat's", "naïve", "x1y22", "$5", "|", "日本語", "a\nb", "don't", "…", "😀", "RUN", "tab\tbed", "thecat"]
    odd = [None, "", " ", "  two  spaces ", "\n x \n \ny", "a   b", "bell\x1c x", "▁ low", "<|endoftext|> end", "<s> <0x41>",
           "one", "one", "e ́ x", "end ", " start", "\x00 null", "ΣΑΣ ΟΔΟΣ"]
    prose = [" ".join(draw.choice(words) for _ in range(draw.randint(1, 300))) for _ in range(60)]
    return [*odd, *prose, *prose[:9], "long text " * 6000, "w" * 3000, "the cat " * 40_000 + "▁", None]


def test_audit(spark, texts):
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, len(texts), 2)] + [(2, None, None)]
    docs, marks, seen = [], {i: (q == 1, t == 1) for i, q, t in labels if q is not None}, set()
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "D": bool(re.search(r"[#$%&*|]", text)),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "E": text in seen}
        seen.add(text)
        docs.append((("", "", "en", "fr")[i % 4], {f for f in fails if fails[f]}, *marks.get(i, (False, False))))
    expected, shapley = {}, collections.Counter()
    for part, order in itertools.product(("", "en", "fr"), itertools.permutations("ABCDE")):
        left = [d for d in docs if d[0] == part]
        for step, f in enumerate(order, 1):
            gone, stay = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
            failing = sum(d[0] == part and f in d[1] for d in docs)
            expected[part, "".join(order), step] = (f, len(stay), len(gone), failing - len(gone), sum(d[0] == part and d[1] == {f} for d in docs),
                                                    sum(d[2] for d in gone), sum(d[3] for d in gone))
            shapley[part, f] += len(gone)
            left = stay
    found = filter_audit.audit(filter_audit.count_failures(
        table(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")), "ABCDE").collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == {k: (*v, shapley[k[0], v[0]]) for k, v in expected.items()}


def test_audit_of_repeated_and_missing_ids(spark):
    """One row of each text is the original, whatever its id."""
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string").selectExpr("*", "'en' AS lang")
    counts = filter_audit.count_failures(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert {r["failed"]: r["documents"] for r in counts.collect() if r["documents"]} == {1: 2, 17: 2}


def best_fit(lengths, size):
    """How many sequences plain best-fit packing of single pieces needs, longest first."""
    free = []
    for length in sorted(lengths, reverse=True):
        able = [i for i, space in enumerate(free) if space >= length]
        if able:
            free[min(able, key=free.__getitem__)] -= length
        else:
            free.append(size - length)
    return len(free)


def test_plan_packs_like_single_pieces():
    draw = random.Random(9)
    for size, most in ((10, 10), (50, 50), (50, 9), (64, 40)):
        for _ in range(40):
            lengths = [draw.randint(1, most) for _ in range(draw.randint(0, 120))]
            used, ranks = collections.defaultdict(set), collections.defaultdict(list)
            for slots in packing.plan_slots(collections.Counter(lengths), size):
                ranks[slots.length] += range(slots.first_rank, slots.first_rank + slots.count)
                for i in range(slots.count):
                    at = slots.offset + i % slots.each * slots.length
                    place = set(range(at, at + slots.length))
                    assert not place & used[slots.first_sequence + i // slots.each]
                    used[slots.first_sequence + i // slots.each] |= place
            assert ranks == {n: list(range(c)) for n, c in collections.Counter(lengths).items()}
            assert all(place == set(range(len(place))) and len(place) <= size for place in used.values())
            assert len(used) == best_fit(lengths, size)


@pytest.mark.parametrize("block", [packing._BLOCK, 3])
def test_packed_texts(spark, texts, monkeypatch, block):
    monkeypatch.setattr(packing, "_BLOCK", block)
    tokenizer, expected = Tokenizer.from_file(packing.default_tokenizer_file()), {}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for number, at in enumerate(range(0, len(ids), 4096)):
            expected[i, number] = (at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes()))
    pieces = packing.token_pieces(table(spark, texts)).selectExpr("doc_id", "piece", "start", "length", "crc32(ids)").checkpoint()
    found = packing.pack(pieces).collect()
    assert len(found) == len(expected) and {tuple(r)[:2]: tuple(r)[2:5] for r in found} == expected
    sequences = collections.defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        assert [at for at, _ in sorted(places)] == [0, *itertools.accumulate(n for _, n in sorted(places))][:-1]
        assert sum(n for _, n in places) <= 4096
    assert len(sequences) == best_fit([r["length"] for r in found], 4096)


def test_aligned_texts(spark, texts, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 5000)  # several blocks
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_FILE))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_FILE))
    letters = alignment.letters_of_bytes()
    expected, linked = {}, {}
    for i, text in enumerate(texts):
        a = one.encode(" " + (text or ""), add_special_tokens=False)
        b = two.encode(text or "")
        a_bytes = [bytes(letters[c] for c in t) for t in a.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if two.is_byte(n) else p.replace("▁", " ").encode() for n in b for p in [two.id_to_piece(n)]]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            expected[i], linked[i] = (0, 0, 0, ""), []
            continue
        a_ends, b_ends = (list(itertools.accumulate(map(len, x))) for x in (a_bytes, b_bytes))
        a_group, b_group = ([sum(cut < end for cut in sorted(set(a_ends) & set(b_ends))) for end in ends] if len(a_ends) < 2000 else None
                            for ends in (a_ends, b_ends))
        owner = [np.repeat(np.arange(len(x)), list(map(len, x))) for x in (a_bytes, b_bytes)]
        linked[i] = [(a.ids[x], b[y]) for x, y in sorted(set(zip(*(o.tolist() for o in owner))))]
        groups = None if a_group is None else ";".join(
            ",".join(str(n) for n, k in zip(a.ids, a_group) if k == g) + "|" + ",".join(str(n) for n, k in zip(b, b_group) if k == g)
            for g in range(max(a_group) + 1))
        expected[i] = (len(a.ids), len(b), len(set(a_ends) & set(b_ends)), groups)
    counts = collections.Counter(pair for links in linked.values() for pair in links)
    best = collections.Counter()
    for (_, second), number in counts.items():
        best[second] = max(best[second], number)
    # Rows are dealt over tasks, so that common pairs come from several blocks.
    found = {r["doc_id"]: r for r in alignment.rate_links(alignment.align_texts(table(spark, texts)).checkpoint()).collect()}
    assert len(found) == len(texts) and any(not e[0] and texts[i] for i, e in expected.items())
    for i, links in linked.items():
        row = found[i]
        assert (row["n_a"], row["n_b"], row["n_groups"]) == expected[i][:3], texts[i]
        assert expected[i][3] in (None, row["groups"])
        assert (row["n_links"], row["n_best"], row["count_sum"]) == (
            len(links), sum(counts[pair] == best[pair[1]] for pair in links), sum(counts[pair] for pair in links))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.count_failures(docs, labels), "ABCDE").collect() == []
    assert packing.pack(packing.token_pieces(docs)).collect() == []
    assert alignment.rate_links(alignment.align_texts(docs)).collect() == []


@pytest.mark.parametrize("job", [filter_audit.document_filter_audit, packing.packed_documents, alignment.document_alignment])
def test_jobs_cover_every_document(spark, job):
    ids = {r[0] for r in spark.read.parquet(data_dir("odd") + "/documents.parquet").select("doc_id").collect()}
    found = job(spark, data_dir("odd"))
    if "doc_id" in found.columns:
        assert {r[0] for r in found.select("doc_id").collect()} == ids
    else:
        assert found.where("step = 1 AND filter_order = 'ABCDE'").selectExpr("sum(kept + removed)").first()[0] == len(ids)


def test_words_are_parted_at_single_spaces_only(texts):
    """The distinct words and their numbers give every text back, whatever white space it has."""
    texts = [*texts[:70], "a\u3000 b c\xa0 d e \u2003f \x85 g é h", " ", "x "]
    counts, numbers, words = word_memory.distinct_words(pa.array(texts), word_memory.single_spaces)
    found = iter([words[i] for i in numbers])
    assert len(set(words)) == len(words)
    assert [list(itertools.islice(found, n)) for n in counts] == [re.split(r"(?<=\S) (?=\S)", text) if text else [] for text in texts]


def test_packing_encodes_a_word_once(monkeypatch):
    """Line ends and stops don't make new words of known ones."""
    with open(packing.default_tokenizer_file(), encoding="utf-8") as file:
        memory = packing._word_ids.__wrapped__(file.read())
    given, work = [], memory.work
    monkeypatch.setattr(memory, "work", lambda words: given.extend(words) or work(words))
    list(memory.read(pa.array(["end. end\nend, end", "end"])))
    assert sorted(given) == [",", ".", "end"]


def test_merges_need_few_queries(monkeypatch):
    """Short pieces share a query, and many long ones don't."""
    encoder, sizes = tokens.Encoder(tokens.read_ranks(tokens.default_rank_file())), []
    contract = encoder.contract
    monkeypatch.setattr(encoder, "contract", lambda pieces: sizes.append(len(pieces)) or contract(pieces))
    encoder.learn({f"#{n:05}" for n in range(9_000)})
    assert sum(sizes) == 9_000 and len(sizes) == 1
    encoder.learn({f"#{n:05}" * 10 for n in range(1_500)})
    assert sum(sizes) == 10_500 and len(sizes) > 2
    encoder.close()


def test_repeated_pieces_are_kept(monkeypatch):
    """A worker that has met too many pieces forgets only those that came once."""
    monkeypatch.setattr(tokens, "REMEMBERED", 6)
    encoder = tokens.Encoder(tokens.read_ranks(tokens.default_rank_file()))
    first = encoder.encode(["qzxv qzxv qzxv jkwq bbvx zzqj wwqk vvxz qqqz"])[0].tolist()
    learned, learn = [], encoder.learn
    monkeypatch.setattr(encoder, "learn", lambda pieces: learned.extend(pieces) or learn(pieces))
    assert encoder.encode(["qzxv qzxv qzxv jkwq bbvx zzqj wwqk vvxz qqqz"])[0].tolist() == first
    assert " qzxv" not in learned and " jkwq" in learned
    encoder.close()
