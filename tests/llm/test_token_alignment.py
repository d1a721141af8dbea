"""Token alignment against plain Python over both tokenizers' own output.  Texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from claimflow.llm import token_alignment
from claimflow.llm.token_alignment import align_tokens, byte_of_character, row_products, summarise_alignment

SCHEMA = "doc_id long, text string, n_a string, pairs string, row string, key string"


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    bits = ["the ", "Übermaß", " ", "  ", "\n", "\n\n", "\t", "é", "é", "漢字", "🙂", "don't", " 2024", "…", " ", "▁", "<s>", "<|endoftext|>", "<0x0A>", "\r\n", "internationalisation", "x1y", "​", "ﬁ"]
    made = ["".join(r.choice(bits) for _ in range(r.randrange(1, 60))) for _ in range(150)]
    return [None, "", " ", "\n", "a", "a", "word " * 3000, *made]


@pytest.fixture(scope="module")
def plain(files, texts):
    """Ids and byte ends of both tokenizers for each text, None without tokens."""
    one, other = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    one.encode_special_tokens = True
    spelled, found = byte_of_character(), []
    for text in texts:
        a = one.encode(" " + (text or ""), add_special_tokens=False).ids
        b = other.encode(text or "")
        a_bytes = [bytes(spelled[c] for c in one.id_to_token(i)) for i in a]
        b_bytes = [
            bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode() for i in b
        ]
        whole = (" " + (text or "")).encode()
        good = text and b"".join(a_bytes) == whole and b"".join(b_bytes) == whole
        found.append((a, b, list(np.cumsum([len(x) for x in a_bytes])), list(np.cumsum([len(x) for x in b_bytes]))) if good else None)
    return found


@pytest.mark.parametrize("frequent", [500_000, 20])
def test_summary_equals_plain_python(spark, files, texts, plain, frequent, monkeypatch):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    counts = Counter((a[ea.index(e)], b[eb.index(e)]) for x in plain if x for a, b, ea, eb in [x] for e in set(ea) & set(eb))
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    want = []
    for i, x in enumerate(plain):
        if x is None:
            want.append((i, 0, 0, 0, 0, 0, 0, ""))
            continue
        a, b, ea, eb = x
        ends = sorted(set(ea) & set(eb))
        links = [(a[ea.index(e)], b[eb.index(e)]) for e in ends]
        groups, low = [], 0
        for e in ends:
            groups.append("|".join(",".join(str(t) for t, end in zip(ids, at) if low < end <= e) for ids, at in ((a, ea), (b, eb))))
            low = e
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        best = sum(counts[p] == highest[p[1]] for p in links)
        want.append((i, len(a), len(b), len(groups), len(links), best, sum(counts[p] for p in links), digest))
    frame = spark.createDataFrame([(i, t, "x", "y", "z", "k") for i, t in enumerate(texts)], SCHEMA)
    assert sorted(tuple(r) for r in summarise_alignment(frame, *files).collect()) == want


def test_links_cover_shared_bytes_and_groups(spark, files, texts, plain):
    frame = spark.createDataFrame([(i, t, "x", "y", "z", "k") for i, t in enumerate(texts) if t is None or len(t) < 400], SCHEMA)
    for row in align_tokens(frame, *files).collect():
        if plain[row["doc_id"]] is None:
            assert not (row["a_ids"] or row["b_ids"] or row["overlaps"] or row["grouped"])
            continue
        a, b, ea, eb = plain[row["doc_id"]]
        assert (row["a_ids"], row["b_ids"]) == (a, b)
        shared, grouped, together = [], [], set(ea) & set(eb)
        for i, end in enumerate(ea):
            for j, other in enumerate(eb):
                n = min(end, other) - max(ea[i - 1] if i else 0, eb[j - 1] if j else 0)
                if n > 0:
                    shared.append((i, j, n))
                if sum(e < end for e in together) == sum(e < other for e in together):
                    grouped.append((i, j))
        assert [tuple(x) for x in row["overlaps"]] == shared and [tuple(x) for x in row["grouped"]] == grouped


def test_row_products_equal_dense_ones():
    r = np.random.default_rng(1)
    a, b = r.integers(0, 2, (9, 14)), r.integers(0, 2, (14, 6))
    b[:, 0] = 0
    rows = [(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1]) for m in (a, b)]
    i, j, values = row_products(*rows)
    dense = np.zeros((9, 6), int)
    dense[i, j] = values
    assert (dense == a @ b).all()


def test_no_documents(spark, files):
    empty = spark.createDataFrame([], SCHEMA)
    assert summarise_alignment(empty, *files).count() == 0 and align_tokens(empty, *files).count() == 0
