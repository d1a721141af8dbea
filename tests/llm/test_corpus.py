"""The corpus operators on small made-up rows, against plain Python versions.

Texts, credentials, pages and URLs here are invented for the tests.
"""

import gzip
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimflow.llm import (
    decontamination,
    html_text,
    jaccard_join,
    language_id,
    line_frequency,
    packing,
    queries,
    secret_scan,
    substring_dedup,
    url_rules,
    warc,
)

SCHEMA = "doc_id long, text string, source string, kept string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def passage(seed, count, vocabulary=400):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}" for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages and odd rows: NULLs, empty and long texts, repeated keys."""
    base, shared = passage(1, 120), passage(2, 70)
    near = base.split()
    near[60] = "changed"
    rows = [
        (1, base), (2, base), (3, " ".join(near).upper()), (4, passage(3, 40) + "\n" + shared), (5, shared + " " + passage(4, 90)),
        (6, None), (7, ""), (8, " \n\t "), (9, "one two"), (10, "one two"), (11, passage(5, 30_000)), (12, "é ñ 漢字 #$%"),
        (12, passage(6, 60)), (None, base), (None, None), (5, shared + " " + passage(4, 90)),
    ]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, None if i == 4 else "s", "x", "y") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def bag(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_near_duplicates_equal_a_comparison_of_all_pairs(texts, documents, empty):
    sets = []
    for _, t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and other and 100 * len(one & other) >= 75 * len(one | other):
                group = [group[b] if g == group[a] else g for g in group]
    first = {g: min((i for (i, _), h in zip(texts, group) if h == g and i is not None), default=None) for g in group}
    want = [(i, len(s), first[g]) for (i, _), s, g in zip(texts, sets, group)]
    assert bag(jaccard_join.link_near_duplicates(documents).collect()) == bag(want)
    assert jaccard_join.link_near_duplicates(empty).count() == 0
    kept = jaccard_join.keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == [1, 4, 5, 6, 7, 8, 9, 11, 12, 12]


def test_small_linked_sets_share_a_signature_that_few_others_have():
    r, held = np.random.default_rng(5), {}
    for size in [*range(3, 28)] * 40:
        one = r.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        other = one[: max(1, -(-3 * size // 4))]
        signed = []
        for shingles in (np.sort(one), np.sort(other)):
            band = jaccard_join._band_of(shingles)
            signed.append({int(x) for b in (band, band + 1) for x in jaccard_join.parts_of(b).signatures(shingles, jaccard_join.mix(shingles))})
        assert len(other) == len(one) or signed[0] & signed[1]
        for signature in signed[0]:
            held[signature] = held.get(signature, 0) + 1
    assert max(held.values()) <= 3


def test_repeats_equal_a_comparison_of_all_windows(texts, documents, empty):
    words = [WORD.findall(t or "") for _, t in texts]
    first = {}
    for (i, _), w in zip(texts, words):
        for at in range(len(w) - 49) if i is not None else ():
            k = tuple(w[at : at + 50])
            first[k] = min(i, first.get(k, i))
    want = []
    for (i, _), w in zip(texts, words):
        gone = {p for at in range(len(w) - 49) if i is not None and first[tuple(w[at : at + 50])] < i for p in range(at, at + 50)}
        want.append((i, len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)))
    assert bag(substring_dedup.remove_repeats(documents).collect()) == bag(want)
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_benchmark_passages(spark, documents, texts, empty):
    inside = " ".join(texts[0][1].split()[20:32]).upper().replace(" ", ", ")
    items = spark.createDataFrame([(1, inside), (2, "ONE two!"), (3, None), (4, ""), (5, "never seen words"), (None, "one")], "item_id int, text string")
    out = decontamination.mark_contaminated(documents, items)
    got = {(r.doc_id, r.n_hit, tuple(r["items"])) for r in out.where("contaminated").collect()}
    assert got == {(1, 12, (1,)), (2, 12, (1,)), (3, 12, (1,)), (None, 12, (1,)), (9, 2, (2,)), (10, 2, (2,))}
    assert out.count() == len(texts)
    assert decontamination.mark_contaminated(empty, items).count() == 0
    assert decontamination.mark_contaminated(documents, items.limit(0)).where("contaminated").count() == 0


def test_secrets_and_linked_parts(spark):
    lone, key = "pwd=hunter22", "Ab1" * 13 + "Z"
    rows = [
        (1, f"é password: abcdefgh1 and TOKEN=short {'0a' * 16} AKIA{'Q' * 12}"), (2, f"{lone} alone"),
        (3, f"user: maria\n{lone}"), (4, f"AKIA{'Q' * 12} {key}"), (5, None), (6, ""), (7, f"user: maria {'x ' * 400}{lone}"),
        (3, f"user: maria\n{lone}"),
    ]
    out = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id int, text string"))
    got = bag(out.select("doc_id", secret_scan.span_list(F.concat("secrets", "linked_secrets"))).collect())
    assert got == bag([
        (1, "assign:2:21,hex:38:70,access:71:87"), (2, ""), (3, "linked:12:24"), (3, "linked:12:24"),
        (4, "access:0:16,linked:17:57"), (5, ""), (6, ""), (7, ""),
    ])
    clean = secret_scan.without_secrets(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r.text for r in clean if r.doc_id == 1} == {"é [secret] and TOKEN=short [secret] [secret]"}
    assert {r.text for r in clean if r.doc_id == 5} == {None}


def test_secrets_with_prefixed_labels_and_short_values(spark):
    # All credentials are made up for the test.
    key = "Ab1/" * 10
    secrets = {
        f"AWS_ACCESS_KEY_ID=AKIA{'Q' * 16}\nAWS_": f"SECRET_ACCESS_KEY={key}",
        f"AKIA{'Q' * 16} x=": key,
        "DB_USER=maria\nDB_": "PASS=hunter2",
        "DB_HOST=db.example.org\nDB_": "PASS=hunter2",
        "user=maria host=db.example.org ": "password=hunter2",
        "dbUser: maria, db": "Pwd: hunter22",
    }
    alone = [f"AWS_SECRET_ACCESS_KEY={key}", "DB_PASS=hunter2", "password=hunter2"]
    rows = list(enumerate([a + b for a, b in secrets.items()] + alone))
    out = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    found = {r.doc_id: [r.text[s.start : s.end] for s in r.linked_secrets] for r in out}
    assert found == dict(enumerate([[s] for s in secrets.values()] + [[]] * len(alone)))


def test_logins_in_urls_and_commands(spark):
    # All credentials are made up for the test.
    secrets = {
        "postgres://maria:hunter22@db.example.org/x": "maria:hunter22",
        "see https://:s3cr@example.org": ":s3cr",
        "curl -s -u maria:hunter22 https://example.org": "maria:hunter22",
        "boarding pass: required at host: counter": None,
        "https://example.org:8080/a@b and run -u a:bcd": None,
        "pwd=hunter22 postgres://db.example.org/x": "pwd=hunter22",
    }
    table = spark.createDataFrame(list(enumerate(secrets)), "doc_id int, text string")
    found = {r.text: [r.text[s.start : s.end] for s in r.linked_secrets] for r in secret_scan.find_secrets(table).collect()}
    assert found == {text: [secret] if secret else [] for text, secret in secrets.items()}


def test_secrets_are_linked_wherever_they_stand_in_the_text(spark):
    # All credentials are made up for the test.
    key, long = "Ab1/" * 10, "private_key=" + "Ab1/" * 400
    texts = [" " * at + key + " " * 290 + "user=maria" for at in (0, 100, 280, 299)]
    texts += [f"{long} user=maria", f"user=maria {long}", f"{key}{' ' * 301}user=maria"]
    out = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: [r.text[s.start : s.end] for s in r.linked_secrets] for r in out} == {
        0: [key], 1: [key], 2: [key], 3: [key], 4: [long], 5: [long], 6: [],
    }


def test_quality_measures_and_lines_that_a_host_repeats(spark, documents, texts, empty):
    menu = passage(9, 60)
    rows = [(i, f"{menu}\n{passage(100 + i, 20)}", "a", "", "") for i in range(30)] + [(99, menu, "b", "", "")]
    out = {r.doc_id: r for r in line_frequency.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out[0].kept and out[99].kept and not any(out[i].kept for i in range(1, 30)) and out[5].n_removed == 60
    one = line_frequency.judge_quality(spark.createDataFrame([(1, "a b c\n\na b c\n #<x", "a", "", "")], SCHEMA)).first()
    assert (one.n_words, one.word_chars, one.n_symbols, one.n_dup_lines, one.n_repeat_words) == (7, 9, 2, 1, 6)
    assert line_frequency.judge_quality(documents).count() == len(texts)
    assert line_frequency.judge_quality(empty).count() == 0


def test_texts_without_the_lines_that_a_host_repeats(spark, documents):
    rows = [(i, f"Menu  one\n\nown {i}\nmenu ONE\nend {i}", "a", "x", "y") for i in range(30)] + [(99, "menu one", "b", "x", "y"), (100, None, "a", "x", "y")]
    out = line_frequency.without_frequent_lines(spark.createDataFrame(rows, SCHEMA))
    want = rows[:1] + [(i, f"\nown {i}\nend {i}", "a", "x", "y") for i in range(1, 30)] + rows[30:]
    assert out.columns == documents.columns and bag(out.collect()) == bag(want)
    assert bag(line_frequency.without_frequent_lines(documents).collect()) == bag(documents.collect())


def test_a_repeated_row_does_not_make_its_lines_frequent(spark):
    rows = [(1, "shared line", "a", "", "")] * 25 + [(2, "shared line", "a", "", ""), (None, "shared line", "a", "", "")]
    table = spark.createDataFrame(rows, SCHEMA)
    assert bag(line_frequency.without_frequent_lines(table).collect()) == bag(rows)
    assert line_frequency.without_frequent_lines(table, limit=2).where("text = 'shared line'").count() == 1


def test_packing_keeps_every_token(spark, documents, texts, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = packing.pack_documents(documents, file).collect()
    want = []
    for i, t in texts:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(i, p, zlib.crc32(ids[a : a + 2048].tobytes())) for p, a in enumerate(range(0, len(ids), 2048))]
    assert bag((r.doc_id, r.piece, zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in rows) == bag(want)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048 and len(ends) <= -(-sum(r.length for r in rows) // 2048) + 1
    assert packing.pack_documents(empty, file).count() == 0


def test_frequent_words_are_encoded_once(monkeypatch):
    """The words are made up for the test."""
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(packing.WordTokenizer, "MAX_WORDS", 12)
    monkeypatch.setattr(packing.WordTokenizer, "KEPT_WORDS", 6)
    with open(file, encoding="utf-8") as f:
        words = packing.WordTokenizer(f.read())
    learned, learn = [], words._learn
    monkeypatch.setattr(words, "_learn", lambda new: (learned.extend(new), learn(new)))
    plain = Tokenizer.from_file(file)
    for i in range(20):
        texts = [f"Often, often OFTEN. rare{i}x it's's. a.b’.", "", f"!Émile é. e\u0301. a.\u0301 {'pq' * i}?!\noften", "often", "; x"]
        data = [t.encode() for t in texts]
        found = words.encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0] + [len(d) for d in data]))
        assert [ids.tolist() for ids in found] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert learned.count(b"often") == 1 and b"Often," not in learned


def test_packing_merges_underfull_sequences_of_all_tasks(spark):
    # Pairs fill a sequence, but a task holds only one half of each pair.
    halves = spark.range(100_000).select("id", F.when(F.col("id") < 50_000, 1100).otherwise(948).cast("long").alias("length"))
    packed = packing.pack_pieces(halves.repartitionByRange(4, "id")).groupBy("sequence_id")
    sequences = packed.agg(F.sum("length").alias("fill"), F.sort_array(F.collect_list("offset")).alias("at"))
    assert [tuple(r) for r in sequences.groupBy("fill", "at").count().collect()] == [(2048, [0, 1100], 50_000)]


def test_best_fit_plans_each_piece_once_without_gaps():
    lengths = random.Random(3).choices(range(2049), k=5000)
    counts = {n: lengths.count(n) for n in set(lengths)}
    taken, numbers = {}, {}
    for length, first, end, sequence, each, offset in packing.best_fit(counts, 2048):
        assert first == numbers.get(length, 0)
        numbers[length] = end
        for k in range(end - first):
            taken.setdefault(sequence + k // each, []).append((offset + k % each * length, length))
    assert numbers == counts
    for pieces in taken.values():
        ends = [0, *(a + n for a, n in sorted(pieces))]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048
    assert len(taken) <= 1.01 * sum(lengths) / 2048 + 1


def test_sets_that_share_signatures_hand_on_no_more_rows_than_they_have():
    # Six hundred sets that all look alike by their sketches, each a component of its own, under forty signatures.
    ids = np.arange(600)
    made = 0
    for signature in range(40):
        columns = {
            "signature": np.full(600, signature), "set_id": ids, "component": ids, "n_shingles": np.full(600, 100),
        }
        batch = pa.table({k: pa.array(v, pa.int64()) for k, v in columns.items()} | {
            "sketch": pa.array([bytes(64)] * 600), "lowest": pa.array([list(range(8))] * 600, pa.list_(pa.int64())),
        }).combine_chunks().to_batches()[0]
        found = list(jaccard_join._undecided(iter([batch.slice(0, 250), batch.slice(250)])))
        made += sum(b.num_rows for b in found)
    assert made == 600


def test_languages(spark, empty):
    words = {"aa": "lorem ipsum dolor", "bb": "quark zyx wyvern"}
    r = random.Random(3)
    rows = [(i, " ".join(r.choices(words[k].split(), k=12)), k) for i, k in enumerate(["aa", "bb"] * 150)]
    model = language_id.train_language_model(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    tries = spark.createDataFrame([(1, "dolor lorem", 5), (2, "zyx", 5), (3, None, 5), (4, "12 !?", 5)], "doc_id int, text string, score int")
    out = {x.doc_id: (x.lang_pred, x.rejected) for x in language_id.identify_languages(tries, model).collect()}
    assert out == {1: ("aa", False), 2: ("bb", False), 3: ("und", True), 4: ("und", True)}
    nothing = language_id.train_language_model(empty.withColumn("lang", F.lit("x")))
    assert {x.lang_pred for x in language_id.identify_languages(tries, nothing).collect()} == {"und"}


def test_main_text(spark):
    page = (
        "<html><title>t</title><script>var a='</p>'</script><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
        "<article><h1>A &amp; B</h1><p>First <b>bold</b>\n text<br>here<div class='comments'><p>me too</p></div><p>Last</article>"
        "<footer>about us and much more text than the page has</footer>"
    )
    pages = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "plain words", "x")], "page_id int, html string, text string")
    out = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert out == {1: "A & B\nFirst bold text here\nLast", 2: "", 3: "", 4: "plain words"}
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page, text", [
    ('<article><p>a<img class="banner" src=x> b<hr id="share"><p>c</article>', "a b\nc"),
    ("<article><p class=notice>ad<p>a<ul><li class=ad>ad<li>b</ul>c</article>", "a\nb\nc"),
    ("<article><ul><li class=ad>ad</ul>a<div><span class=share>ad</div>b</article>", "a\nb"),
    ('<article><div class="entry no-sidebar" data-id="share">a</div></article>', "a"),
])
def test_asides_end_where_their_element_ends(page, text):
    assert html_text.main_text(page, {}) == text


@pytest.mark.parametrize("page, text", [
    ("<main><p>a b</p><article>card</article><p>c d e</p></main>footer", "a b\ncard\nc d e"),
    ("<article>a</article><nav>menu</nav>between<article>b c</article>", "a\nb c"),
    ("<div class=related><article>card</article></div><article>a</article>", "a"),
    ("<div><article><p>a</p></div>b</article></div>footer", "a\nb"),
])
def test_all_marked_parts_of_a_page_are_its_article(page, text):
    assert html_text.main_text(page, {}) == text


def test_marked_and_unmarked_pages_give_the_same_text(spark):
    page = "<div><ul><li><a>Home</a></li></ul></div><{0}><h1>Title {1}</h1><p>Own text.</p></{0}><footer>more words than the article itself has</footer>"
    rows = [(i, page.format("div" if i % 5 == 0 else "article", i)) for i in range(30)]
    out = html_text.extract_main_text(spark.createDataFrame(rows, "page_id int, html string")).collect()
    assert {r.page_id: r.text for r in out} == {i: f"Title {i}\nOwn text." for i in range(30)}


@pytest.mark.parametrize("name", "comment-list ad-slot cookie-banner site-footer share_buttons newsletter-signup related-posts".split())
def test_names_of_several_parts_mark_asides(name):
    page = f'<article class="no-sidebar category-social"><p>Own text.</p><div class="x {name}">Other text.</div><p id="has-ads">More.</p></article>'
    assert html_text.main_text(page, {}) == "Own text.\nMore."


def test_archives_round_trip(spark, tmp_path):
    body = "é\r\n\r\n" + "x" * 200
    pages = spark.createDataFrame([(3, "u3", body), (1, "u\n1", body), (2, None, "small"), (4, "u4", "small"), (5, "u5", None)], "page_id int, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"))
    got = warc.assemble_captures(warc.read_records(spark, str(tmp_path / "w"))).collect()
    digest = hashlib.sha256(body.encode()).hexdigest()
    kinds = {r.id: (r.response.type, r.response.refers_to) for r in got}
    assert len(got) == 5 and all(r.request and r.metadata for r in got)
    assert kinds["<urn:page:3:response>"] == ("revisit", "<urn:page:1:response>")
    first = next(r for r in got if r.id == "<urn:page:1:response>")
    assert first.response.payload_digest == digest and bytes(first.response.content).endswith(body.encode())


def test_archives_with_one_member_per_record(spark, tmp_path):
    records = [
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID:<{kind}>\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()
        for kind, body in (("warcinfo", "a: b"), ("response", "HTTP/1.1 200 OK\r\n\r\n\r\n\r\npage\r\n"), ("metadata", ""))
    ]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    got = {r.id: r for r in warc.read_records(spark, str(tmp_path)).collect()}
    assert list(got) == ["<warcinfo>", "<response>", "<metadata>"]
    assert got["<response>"].payload_digest == hashlib.sha256(b"\r\n\r\npage\r\n").hexdigest()


def test_every_repeated_page_is_a_capture_of_its_own(spark, tmp_path):
    rows = [(1, "u", "x" * 200)] * 3 + [(None, "u", "x" * 200)] * 2 + [(None, "v", "small")] * 2 + [(1, "u", "y" * 200), (2, "u", "y" * 200)]
    warc.write_archives(spark.createDataFrame(rows, "page_id int, url string, html string"), str(tmp_path / "w"))
    got = warc.assemble_captures(warc.read_records(spark, str(tmp_path / "w"))).collect()
    assert len(got) == len({r.id for r in got}) == len(rows) and all(r.request and r.metadata for r in got)
    responses = {r.id for r in got if r.response.type == "response"}
    assert len(responses) == 4 and {r.response.refers_to for r in got if r.id not in responses} <= responses


def test_url_rules(spark):
    rows = [(i, f"http://good{i % 5}.org/page/{i}") for i in range(60)] + [(100 + i, f"http://x{i}.bets.org/win/{i}") for i in range(30)]
    rows += [(200, "https://A.EXAMPLE.net/en/x?q#f"), (201, "http://b.net"), (202, None), (203, "no-scheme.net/en/"), (204, "http://c.net/en/")]
    pages = spark.createDataFrame(rows, "page_id int, url string")
    labels = spark.createDataFrame([(i, i >= 100) for i, _ in rows[:85]], "page_id int, bad boolean")
    out = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, labels, {"net/": "block", "example.net/en/": "allow"}).collect()}
    assert out[200] == ("a.example.net", "/en/x", "example.net/en/", "allow") and out[204][2:] == ("net/", "block")
    assert out[201] == ("b.net", "", None, "allow") and out[202] == out[203] == ("", "", None, "allow")
    assert out[129][3] == "block" and out[7][3] == "allow"


def test_url_rules_learn_from_the_document_that_a_page_shows(spark, tmp_path):
    ends = ["", "/", ".html", "?page=2", "#top"]
    hosts = [f"good{i % 5}.org" if i < 60 else f"x{i}.bets.org" for i in range(90)]
    pages = [(i, f"http://{host}/en/{89 - i}{ends[i % 5]}", "") for i, host in enumerate(hosts)]
    labels = [(89 - i, 1, int(i >= 60)) for i in range(85)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    out = queries.page_url_verdicts(spark, str(tmp_path)).collect()
    assert {r.page_id for r in out if r.verdict == "block"} == set(range(60, 90))
