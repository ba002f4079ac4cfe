"""Each corpus operator against a brute-force version, a round trip or held-out accuracy."""

import os
import random
import re
import struct
import time
import zipfile
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyarrow import fs
from pyspark.sql import functions as F

from lakeloom.llm import (archives, byte_bpe, components, contamination, page_text, quality_model, quality_votes, simhash, surrogates,
                          token_counts, toxicity)
from lakeloom.llm.queries import vocabulary

SPACE = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def ranks():
    return vocabulary()


def words(rng, n, pool=400):
    return [f"w{rng.randrange(pool)}" for _ in range(n)]


def test_bpe_equals_the_library_and_decodes_back(ranks):
    library = tiktoken.Encoding("test", pat_str=token_counts.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng, parts = random.Random(1), [*" '  \n\t　\xa0stmdrevla1x!é9ßЖ.😀", "'s", "'re", "'ll", "the"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 50))) for _ in range(3000)] + ["a" * 3000, " " * 500, ""]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    ids, bounds = byte_bpe.Coder(ranks).encode(data, offsets)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [library.encode_ordinary(t) for t in texts]


def test_bpe_on_odd_rows(odd_docs, ranks):
    rows = byte_bpe.decode(byte_bpe.encode(odd_docs, ranks), ranks).collect()
    assert len(rows) == odd_docs.count()
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in rows)
    assert byte_bpe.round_trip(odd_docs.limit(0), ranks).count() == 0


def test_tokens_are_counted_once_and_by_most_bytes(odd_docs, ranks):
    # Tokens end at 2, 6, 9; sections at 4 and 9. The second token lies half in each.
    assert token_counts.attribute(np.array([2, 6, 9]), np.array([4, 9])).tolist() == [2, 1]
    assert token_counts.attribute(np.array([7]), np.array([2, 7])).tolist() == [0, 1]
    for r in token_counts.count_section_tokens(odd_docs, ranks).collect():
        assert sum(s.n_tokens for s in r.sections) == r.n_tokens


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title><script>var a="</p>"</script></head><body><header>Top</header><nav><a href="/">Home</a></nav>
        <article><h1>Title &amp; more</h1><p>First  <b>bold</b> text,
        long enough.<p>Of.</p><div class="comments"><p>Reader says.</p></div></article><aside>Side</aside><form>Mail</form>
        <div class="cookie-notice">We use cookies.</div><footer>End</footer><p"""
    assert page_text.main_text(page) == "Title & more\n\nFirst bold text, long enough.\n\nOf."
    rows = page_text.extract_text(spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "plain", "x")], "id int, html string, text string"))
    assert {r.id: r.text[:5] for r in rows.collect()} == {1: "Title", 2: "", 3: "", 4: "plain"}
    assert page_text.extract_text(rows.limit(0)).count() == 0


def test_main_text_of_nested_and_split_articles():
    long = "<p>A sentence of the article, long enough to count as content.</p>"
    told = long[3:-4]
    links = "<div><ul>" + "<li><a href='/x'>Another page</a></li>" * 5 + "</ul></div>"
    for page, expected in [
            (f"<article><h1>Title</h1><div class=body>{long * 4}</div></article>", ["Title", *[told] * 4]),
            (f"<article><div>{long * 3}</div><section>{long * 7}</section></article>", [told] * 10),
            (f"<article><header><h1>Title</h1></header><section>{long * 3}</section></article>", ["Title", *[told] * 3]),
            (f"<body><h1>Title</h1><main><p>By A. Writer</p><section>{long * 5}</section></main>{links}</body>", ["Title", "By A. Writer", *[told] * 5]),
            (f"<body>{links}<section><h2>One</h2>{long * 3}</section><center>{long * 7}</center></body>", ["One", *[told] * 10])]:
        assert page_text.main_text(page) == "\n\n".join(expected)


def test_articles_in_marked_or_unclosed_parts():
    long = "<p>A sentence of the article, long enough to count as content.</p>" * 4
    told = "\n\n".join([long[3:long.index("</p>")]] * 4)
    menu, comments = "<nav><a href=/>Home</a> <a href=/b>More</a></nav>", "<div class='comment-list'><article><p>I don't agree, not at all.</p></article></div>"
    for page in (f"<form action=/>{menu}<article>{long}</article><footer>End of the page.</footer></form>",
                 f"<div class='site has-sidebar'>{menu}<div>{long}</div></div>", f"<div class='menu-fixed'>{long}</div>",
                 f"<nav><a href=/>Home</a><ul><li>Menu<article>{long}</article>",
                 f"<div class=widget><div class='page menu'><section>{long}</section></div>{comments}</div>",
                 f"<article>{long}{comments}</article><div class='site-footer'>End of the page.</div>"):
        assert page_text.main_text(page) == told
    assert page_text.main_text(f"<article>{long}<section id='related-work'><p>Others wrote on this before.</p></section></article>") == told + "\n\nOthers wrote on this before."
    assert page_text.main_text(f"{menu}{comments}<footer>End of the page, all rights reserved.</footer>") == ""


def test_unclosed_elements_take_linear_time():
    for part in ("<div>word. ", "<div class=ad>word. ", "<form>word. ", "</section><b><div>x"):
        start = time.process_time()
        page_text.main_text(part * 20000)
        assert time.process_time() - start < 4


def test_vote_measures_equal_brute_force(spark, odd_docs):
    rng = random.Random(2)
    texts = [" ".join(words(rng, rng.randrange(1, 60), 5)).replace("w3", "#\nw3 |") for _ in range(60)]
    docs = odd_docs.select("doc_id", "text", "n_words", "votes").union(
        spark.createDataFrame([(100 + i, t, "x", "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string, votes string"))
    for r in quality_votes.measure(docs).collect():
        text = r.text or ""
        found, lines = re.findall(SPACE, text), [x for x in text.split("\n") if re.search(SPACE, x)]
        windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
        counts = Counter(windows)
        covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)}
        assert [r[c] for c in quality_votes.MEASURES] == [
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]


def test_votes_find_the_accurate_rules():
    rng, patterns, truth = random.Random(3), Counter(), {}
    for _ in range(5000):
        good = rng.random() < 0.8
        votes = tuple((1 if good == (rng.random() < p) else -1) if rng.random() < 0.9 else 0 for p in (0.95, 0.9, 0.9, 0.55))
        patterns[votes] += 1
        truth.setdefault(votes, []).append(good)
    model = quality_votes.estimate(patterns)
    right = sum(sum(g == (model.posterior(v) >= 0.5) for g in seen) for v, seen in truth.items())
    assert right / 5000 > 0.93 and abs(model.prior - 0.8) < 0.06


def test_fingerprints_and_classes_equal_brute_force(spark, odd_docs):
    rng = random.Random(4)
    base = [words(rng, 300) for _ in range(12)]
    texts = [" ".join(w if rng.random() > 0.004 else "changed" for w in b) for b in base for _ in range(6)]
    docs = odd_docs.select("doc_id", "text", "fingerprint").union(
        spark.createDataFrame([(100 + i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string"))
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()

    def plain(text):
        found = (text or "").encode().lower().split()
        grams = [b" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))] if found else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {r.doc_id: plain(r.text) for r in docs.collect()}
    assert all(r.fingerprint % 2**64 == marks[r.doc_id] for r in got)
    component = {k: k for k in marks}
    for _ in marks:  # spread the smallest id along close fingerprints until nothing changes
        new = {k: min((component[j] for j in marks if j is not None and (marks[j] ^ marks[k]).bit_count() <= 4), default=None) for k in marks}
        if new == component:
            break
        component = new
    assert {r.doc_id: r.component_id for r in got} == component


def test_cells_link_groups_without_all_pairs():
    marks = np.array([0, 1, 3, 7, 15, 31, 63, 7 << 40], np.int64)
    links = simhash.cell_links(marks, 1)
    assert len(links) == 6 and {x for pair in links for x in pair} == set(marks[:-1].tolist())


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components.connected(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
    assert components.connected(edges.limit(0)).count() == 0


def test_archives_round_trip(spark, scratch):
    big = "<p>" + "é" * 1000
    pages = spark.createDataFrame([(1, "http://a/", big), (2, None, big), (3, "http://c/\r\nX: y", big), (4, "u", "short"), (5, "u", "short"),
                                   (6, "u", None), (None, "u", "x"), (7, 'http://a/ {x} "\n\u2028{é%20', "x")], "page_id long, url string, html string").repartition(2)
    written = archives.write_archives(pages, folder=scratch + "/archives")
    rows = {r.page_id: r for r in archives.read_records(archives.list_records(written)).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in rows.items()} == {
        1: ("revisit", 3, 2003), 2: ("revisit", 3, 2003), 3: ("response", None, 2003), 4: ("response", None, 5), 5: ("response", None, 5),
        6: ("response", None, 0), None: ("response", None, 1), 7: ("response", None, 1)}
    assert (rows[3].url, rows[7].url) == ("http://c/%0D%0AX:%20y", "http://a/%20%7Bx%7D%20%22%0A%E2%80%A8%7B%C3%A9%20")
    assert archives.read_records(archives.list_records(archives.write_archives(pages.limit(0)))).count() == 0
    assert bytes(rows[3].payload).decode() == big
    path = written.first().archive.removeprefix("file://")
    with zipfile.ZipFile(path) as packed:  # another reader agrees on where the members are
        for name, (start, length) in archives.zip_members(fs.LocalFileSystem().open_input_file(path), os.path.getsize(path)).items():
            with open(path, "rb") as raw:
                raw.seek(start)
                assert raw.read(length) == packed.read(name)


def test_zip64_directory(scratch):
    """A hand-made archive whose sizes and offsets stand in the 64-bit fields only."""
    name, data, full = b"a", b"payload", 0xFFFFFFFF
    local = struct.pack("<4s5H3I2H", b"PK\x03\x04", 45, 0, 0, 0, 0, 0, full, full, 1, 0) + name + data
    extra = struct.pack("<HHQQQ", 1, 24, len(data), len(data), 0)
    entry = struct.pack("<4s6H3I5H2I", b"PK\x01\x02", 45, 45, 0, 0, 0, 0, 0, full, full, 1, len(extra), 0, 0, 0, 0, full) + name + extra
    end64 = struct.pack("<4sQ2H2I4Q", b"PK\x06\x06", 44, 45, 45, 0, 0, 1, 1, len(entry), len(local))
    locator = struct.pack("<4sIQI", b"PK\x06\x07", 0, len(local) + len(entry), 1)
    end = struct.pack("<4s4H2IH", b"PK\x05\x06", 0, 0, 0xFFFF, 0xFFFF, full, full, 0)
    path = scratch + "/big.zip"
    with open(path, "wb") as out:
        out.write(local + entry + end64 + locator + end)
    assert archives.zip_members(fs.LocalFileSystem().open_input_file(path), os.path.getsize(path)) == {"a": (31, 7)}


def test_benchmark_passages_equal_brute_force(spark, odd_docs):
    rng = random.Random(5)
    items = [(i, " ".join(words(rng, rng.choice([3, 12, 25])))) for i in range(12)] + [(90, None), (91, "..."), (None, "a b c")]
    texts = [" ".join(words(rng, 30)) + "; " + (items[i % 12][1].upper() if i % 2 else "") + " " + " ".join(words(rng, 20)) for i in range(40)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = odd_docs.select("doc_id", "text", "n_words", "hit_spans").union(
        spark.createDataFrame([(100 + i, t, "x", "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string, hit_spans string"))
    found = contamination.find_passages(docs, benchmark)
    split = lambda text: re.findall(r"[a-z0-9\x80-\U0010FFFF]+", (text or "").lower())
    for r in found.withColumn("n", contamination.n_hit()).collect():
        own, covered, ids = split(r.text), set(), set()
        for key, text in items:
            item = split(text)
            size = min(10, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item and key is not None else ()
            for i in range(len(own) - size + 1 if windows else 0):
                if tuple(own[i:i + size]) in windows:
                    covered |= set(range(i, i + size))
                    ids.add(str(key))
        assert (r.n_words, r.n, r.item_ids) == (len(own), len(covered), sorted(ids))
    cleaned = contamination.remove_passages(found)
    assert cleaned.where("doc_id = 100").first().text == texts[0]
    assert contamination.find_passages(cleaned, benchmark).where(F.size("hit_spans") > 0).count() == 0
    assert contamination.find_passages(docs, benchmark.limit(0)).where(F.size("hit_spans") > 0).count() == 0


def test_passages_of_long_and_copied_texts(spark):
    rng = random.Random(6)
    item = " ".join(words(rng, 14))
    texts = [" ".join(words(rng, 60 + i)) + " " + item + " " + " ".join(words(rng, 5000)) for i in range(0, 20, 5)]
    rows = [(i, texts[i % 4]) for i in range(100)] + [(1000 + i, None if i % 2 else " .. ") for i in range(100)]
    found = contamination.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {(r.doc_id, r.n_words, tuple(map(tuple, r.hit_spans))) for r in found.collect()} == {
        (i, 5074 + i % 4 * 5, ((60 + i % 4 * 5, 74 + i % 4 * 5),)) if i < 1000 else (i, 0, ()) for i, _ in rows}


def test_surrogates_keep_kind_format_and_identity(spark, odd_docs):
    # All personal data here is made up for the test.
    docs = spark.createDataFrame([(1, "Mail Bob.smith@mail.example.com, call +1 (017) 555-7713."), (2, "bob.smith@mail.example.com or 10.1.2.3"),
                                  (3, 'token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce" 9807915762804490'), (4, "Frau Anna Schmidt, Version 2.0.")], "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert [got[i].n_replaced for i in (1, 2, 3, 4)] == [2, 2, 2, 1]
    assert re.fullmatch(r"Mail (\w+@\w+\.com), call \+1 \(\d{3}\) \d{3}-\d{4}\.", got[1].text)[1] == got[2].text.split()[0]
    assert re.fullmatch(r'token = "[0-9a-f]{40}" \d{16}', got[3].text)
    assert re.fullmatch(r"Frau [A-Z][a-z]+ [A-Z][a-z]+, Version 2\.0\.", got[4].text)
    for r, old in zip((got[i].text for i in (1, 2, 3, 4)), ("555-7713", "10.1.2.3", "9807915762804490", "Schmidt")):
        assert old not in r
    same = surrogates.replace_personal_data(odd_docs, "key").select("text").exceptAll(odd_docs.select("text"))
    assert same.count() == 0


def test_spellings_of_one_person_or_number_share_a_surrogate(spark):
    # All personal data here is made up for the test.
    docs = spark.createDataFrame([
        (1, "Mr Ivan Petrov came. Later Mr Petrov left, and Petrov's hat stayed. Ivan!"), (2, "Petrov and Mrs Anna Petrov, Miss The bus in the rain. The end."),
        (3, "+1 (017) 555-7713 or +10175557713 42 times"), (4, "+33 6 12 34 56 78, +34 612 34 56 78, +33612345678.")], "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert [got[i].n_replaced for i in (1, 2, 3, 4)] == [4, 3, 2, 3]
    given, family = re.match(r"Mr (\w+) (\w+) came", got[1].text).groups()
    assert got[1].text == f"Mr {given} {family} came. Later Mr {family} left, and {family}'s hat stayed. {given}!"
    assert re.fullmatch(rf"{family} and Mrs \w+ {family}, Miss \w+ bus in the rain\. The end\.", got[2].text) and "Anna" not in got[2].text
    digits = [re.sub(r"\D", "", x) for x in re.findall(r"\+1[\d ()-]*\d(?= )", got[3].text.replace(" 42 times", " "))]
    assert len(digits) == 2 and digits[0] == digits[1] != "10175557713" and got[3].text.endswith(" 42 times")
    french, spanish, plain = re.fullmatch(r"(\+33 \d \d\d \d\d \d\d \d\d), (\+34 \d{3} \d\d \d\d \d\d), (\+33\d{9})\.", got[4].text).groups()
    assert french.replace(" ", "") == plain != "+33612345678" and spanish != "+34 612 34 56 78"


def test_secrets_in_the_form_of_numbers(spark):
    # All secrets here are made up for the test.
    texts = ["password: ----------------", "password: +abcdefghijklmnopq", "token=+_______________", "secret: 1234-5678-9012-3456"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert [got[i].n_replaced for i in range(4)] == [1] * 4
    assert got[0].text == texts[0] and got[2].text == texts[2]  # nothing in them to replace
    assert re.fullmatch(r"password: \+[a-z]{17}", got[1].text) and got[1].text != texts[1]
    assert re.fullmatch(r"secret: \d{4}-\d{4}-\d{4}-\d{4}", got[3].text) and got[3].text != texts[3]


def test_more_kinds_of_personal_data(spark):
    # All personal data here is made up for the test.
    found = {"Call (212) 555-0199 now": r"Call \(\d{3}\) \d{3}-\d{4} now", "Call 017-555-7713.": r"Call \d{3}-\d{3}-\d{4}\.", "SSN 123-45-6789": r"SSN \d{3}-\d\d-\d{4}",
             "IBAN DE89 3704 0044 0532 0130 00, paid": r"IBAN DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d, paid", "from 2001:db8::8a2e:370:7334 on": r"from [0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{3}:[0-9a-f]{4} on",
             "Dr. Jane Doe came": r"Dr\. [A-Z][a-z]+ [A-Z][a-z]+ came"}
    plain = ["At 12:30:45, std::min of 3.14159 and 1-2-3; 2024-05-01 and 555-0199. Version 10.2.", "ISBN 978-3-16-148410-0, AB12, page 100-200, 1.000.000,00"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*found, *plain])], "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    for i, (text, pattern) in enumerate(found.items()):
        assert got[i].text != text and re.fullmatch(pattern, got[i].text) and got[i].n_replaced == 1, got[i]
    assert [got[len(found) + i].text for i in range(2)] == plain


def test_many_colliding_names_end_distinct(spark):
    # With names this short most of them collide at first. All names are made up for the test.
    rows = [(i, f"Frau {chr(65 + i % 26)}{chr(97 + i // 26)}xe kam") for i in range(300)]
    got = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key", max_retries=20, letters=0)
    assert len({r.text for r in got.collect()}) == 300


def test_numbers_are_permuted_without_collisions(spark):
    numbers = spark.range(10**4).select(F.format_string("+%d 55 555 %04d", F.lit(9), "id").alias("e"))
    assert numbers.select(surrogates.surrogate(F.col("e"), "key")).distinct().count() == 10**4


def labelled(spark, rng, n, mark):
    rows = [(i, words(rng, rng.randrange(30, 90)), int(rng.random() < 0.4)) for i in range(n)]
    docs = [(i, " ".join(mark(w, rng) if y else w), "en") for i, w, y in rows]
    return spark.createDataFrame(docs, "doc_id long, text string, lang string"), spark.createDataFrame([(i, y, y) for i, _, y in rows], "doc_id long, toxic int, quality int")


def accuracy(scored, labels, column, label):
    rows = scored.join(labels, "doc_id").where("doc_id >= 400").select(column, label).collect()
    return sum((r[0] >= 0.5) == (r[1] == 1) for r in rows) / len(rows)


def test_toxicity_on_held_out_documents(spark, odd_docs):
    insult = lambda w, rng: [x if rng.random() > 0.1 else rng.choice(["nasty", "vile", "awful"]) for x in w] + ["vile"]
    docs, labels = labelled(spark, random.Random(6), 600, insult)
    model = toxicity.train(docs, toxicity.fitting_labels(labels.where("doc_id < 400")))
    assert accuracy(toxicity.score(docs, model), labels, "toxicity", "toxic") > 0.95
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score(odd_docs, model).collect())
    judged = toxicity.classify(docs, labels.where("doc_id < 400"), keep_text=False)
    assert judged.columns == ["doc_id", "lang", "toxicity", "is_toxic"]
    assert accuracy(judged.withColumn("is_toxic", F.col("is_toxic").cast("int")), labels, "is_toxic", "toxic") > 0.95
    for table in (odd_docs, odd_docs.limit(0)):
        assert toxicity.classify(table, labels.limit(0)).count() == table.count()


def test_thresholds_of_languages_lean_on_the_general_one(spark):
    scored = spark.createDataFrame([(i, "es" if i < 4 else "en", (i % 2) * (0.5 if i < 4 else 0.8) + 0.1) for i in range(204)], "doc_id long, lang string, toxicity double")
    known = scored.select(F.col("doc_id").alias("key"), (F.col("doc_id") % 2).cast("int").alias("label"))
    counts = toxicity.score_counts(scored.union(scored.where("doc_id < 4")), known)
    assert {lang: sum(n for n, _ in bins.values()) for lang, bins in counts.items()} == {"es": 4, "en": 200}
    cuts = toxicity.language_thresholds(counts)
    own = toxicity.best_threshold(counts["es"], 0.5)
    assert cuts["es"] == pytest.approx((2 * own + 20 * cuts[None]) / 22)
    assert toxicity.language_thresholds({}) == {None: 0.5}


def test_score_of_a_text_does_not_depend_on_its_neighbours():
    model = toxicity.ConvolutionalModel()
    rng = np.random.default_rng(9)
    model.embedding[:-1] = rng.normal(0, 1, model.embedding[:-1].shape)
    texts = [rng.integers(0, model.buckets, (n, 2)).astype(np.int32) + [0, model.buckets] for n in (0, 1, 2, 63, 64, 65, 0, 128, 5)]
    alone = [model.score(t, np.array([0, len(t)]))[0] for t in texts]
    for order in (range(9), range(8, -1, -1)):
        together = model.score(np.concatenate([texts[i] for i in order]), np.cumsum([0, *(len(texts[i]) for i in order)]))
        assert np.allclose(together, [alone[i] for i in order], atol=1e-5)


def test_long_texts_are_pooled_in_runs(monkeypatch):
    model, rng = toxicity.ConvolutionalModel(), np.random.default_rng(10)
    model.embedding[:-1] = rng.normal(0, 1, model.embedding[:-1].shape)
    for n in (257, 1000, 1024, 1025):
        ids = (rng.integers(0, model.buckets, (n, 2)) + [0, model.buckets]).astype(np.int32)
        whole = model.score(ids, np.array([0, n]))
        monkeypatch.setattr(toxicity, "RUN", 256)
        assert np.allclose(model.score(ids, np.array([0, n])), whole, atol=1e-5)
        monkeypatch.undo()


def test_thresholds_separate_counted_scores():
    assert toxicity.best_threshold({900: (5, 5), 600: (2, 2), 100: (50, 1)}, 0.5) == (600 + 101) / 2000
    assert toxicity.best_threshold({900: (5, 0)}, 0.4) == toxicity.best_threshold({}, 0.4) == 0.4


def test_quality_on_held_out_documents(spark, odd_docs):
    docs, labels = labelled(spark, random.Random(7), 600, lambda w, rng: [x + " |" for x in w])
    model = quality_model.train(docs, labels.where("doc_id < 400"))
    assert accuracy(quality_model.score(docs, model), labels, "quality_score", "quality") > 0.95
    assert all(0 <= r.quality_score <= 1 for r in quality_model.score(odd_docs, model).collect())
    assert quality_model.score(odd_docs, quality_model.train(docs.limit(0), labels)).count() == odd_docs.count()


def test_pipeline_on_odd_documents(spark, odd, odd_docs):
    import corpus_pipeline

    docs = odd_docs.select("doc_id", "text", "lang", "source", "n_chars")
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, table, odd)
            assert name == "byte_bpe" or result.columns == docs.columns
            assert result.count() <= table.count()
