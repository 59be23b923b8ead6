import re
import time

import numpy as np

from corpusflow.llm import jobs, langid, linechunks, mixing, packing, pagediff, quality
from tests.llm.conftest import sentence

ODD = [(900, None, "a"), (901, "", "a"), (902, "\n\n", None), (None, "no id at all", "b")]


def test_repeated_passages_stay_only_in_the_first_document(documents, rng):
    passage = "\n".join(sentence(rng, 12) for _ in range(12))
    long_line = sentence(rng, 60)
    own = {i: [sentence(rng, 9) for _ in range(6)] for i in range(6)}
    rows = [(i, "\n".join([*own[i][:3], passage, *own[i][3:], long_line]), "s") for i in own] + ODD
    found = {r["doc_id"]: r for r in linechunks.drop_repeated_passages(documents(rows)).collect()}
    texts = {i: t for i, t, _ in rows}
    assert len(found) == len(rows) and all(found[i]["text"] == texts[i] for i in (0, 900, 901, 902, None))
    for i in range(1, 6):
        assert found[i]["text"] == "\n".join([*own[i], ""])
        assert found[i]["removed_bytes"] == len(texts[i].encode()) - len(found[i]["text"].encode())
    whole = linechunks.drop_repeated_passages(documents(rows), copy_share=0.3).collect()
    assert {r["doc_id"]: r["text"] for r in whole} == texts
    assert linechunks.drop_repeated_passages(documents([])).collect() == []


def test_short_passages_go_from_the_first_line_to_the_last(documents, rng):
    sizes = [(14, 14), (3, 8), (20, 20, 20), (8, 8, 1), (1, 1, 9), (15, 2, 15, 20), (4, 3, 2, 1), (12, 12, 12, 12, 12)]
    passages = ["\n".join(sentence(rng, n) for n in own) for own in sizes * 5]
    around = [[sentence(rng, 9), sentence(rng, 30)] for _ in passages]
    rows = [(i, f"{sentence(rng, 9)}\n{p}\n{sentence(rng, 20)}", "s") for i, p in enumerate(passages)]
    rows += [(100 + i, "\n".join([around[i][0], p, around[i][1]]), "s") for i, p in enumerate(passages)]
    found = {r["doc_id"]: r["text"] for r in linechunks.drop_repeated_passages(documents(rows)).collect()}
    assert found == {i: "\n".join(around[i - 100]) if i >= 100 else text for i, text, _ in rows}


def test_passages_with_other_spacing_or_an_equal_hash_are_told_apart_by_their_bytes(documents, rng):
    lines, ends = [sentence(rng, 12) for _ in range(3)], [sentence(rng, 9) for _ in range(8)]
    rows = [(i, "\n\n\n".join(lines) if i == 2 else "\n".join(lines), "s") for i in range(4)]
    # Made up so that the two lines have one polynomial hash modulo 2**64 (a Thue-Morse sequence and its complement).
    bits = [i.bit_count() % 2 for i in range(1 << 12)]
    alike = [" ".join("ab"[b ^ flip] for b in bits) for flip in (0, 1)]
    rows += [(4 + i, alike[i % 2], "s") for i in range(4)]
    rows = [(i, f"{text}\n{ends[i]}", "s") for i, text, _ in rows]
    found = {r["doc_id"]: r["text"] for r in linechunks.drop_repeated_passages(documents(rows)).collect()}
    assert found == {i: text if i in (0, 4, 5) else ends[i] for i, text, _ in rows}
    hashes = [linechunks.bytetext.span_hashes(np.frombuffer(x.encode(), np.uint8), np.array([0]), np.array([len(x)])) for x in alike]
    assert hashes[0] == hashes[1]


def test_first_occurrence_within_a_document_stays():
    marks = [(0, 4, 7, True), (2, 6, 7, True), (8, 12, 7, True)]
    assert linechunks.without(b"a\nb\na\nb\na\nb\nc", marks) == b"a\nb\na\nb\nc"


def test_packed_pieces_give_back_every_text(documents, rng):
    rows = [(i, sentence(rng, rng.randint(1, 90)), "hot" if i % 3 else f"s{i % 7}") for i in range(200)]
    rows += [(i, "the same text", "hot") for i in range(200, 240)] + [(500, "é漢" * 700, "s"), (500, "x", "s"), *ODD]
    found = packing.pack(documents(rows), capacity=300, shard_rows=60, with_text=True).collect()
    whole = {(i, s, t[s : s + 300]) for i, t, _ in rows if t for s in range(0, len(t), 300)}
    assert {(r["doc_id"], r["start"], r["text"]) for r in found} == whole
    assert all(len(r["text"]) == r["length"] for r in found)
    texts = sorted((i or -1, t) for i, t, _ in rows if t)
    pieces = sorted(((r["doc_id"] or -1), r["start"], r["length"]) for r in found)
    assert sum(n for _, _, n in pieces) == sum(len(t) for _, t in texts)
    spans = {(i, s, n) for i, s, n in pieces}
    assert all((i, s, min(300, len(t) - s)) in spans for i, t in texts for s in range(0, len(t), 300))
    by_bin = {}
    for r in found:
        by_bin.setdefault(r["bin_id"], []).append(r)
    assert all(sum(r["length"] for r in b) <= 300 for b in by_bin.values())
    assert all(sum(200 <= (r["doc_id"] or 0) < 240 for r in b) <= 1 for b in by_bin.values())
    assert packing.pack(documents([])).collect() == []


def test_near_copies_are_packed_apart(spark, documents, rng, tmp_path):
    text = sentence(rng, 100)
    rows = [(i, f"{text} {sentence(rng, 1)} {i}", "s") for i in range(12)] + [(20 + i, sentence(rng, 40), f"s{i}") for i in range(12)]
    documents([*rows, *ODD]).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.pack_documents(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in found} == {i for i, t, _ in [*rows, *ODD] if t}
    bins = [r["bin_id"] for r in found if (r["doc_id"] or 0) < 12 and r["doc_id"] is not None]
    assert len(bins) == len(set(bins)) == 12


def test_best_fit_takes_the_tightest_bin_without_conflict():
    assert packing.best_fit([7, 6, 3, 3], [[1], [2, 9], [1], [3]], [1, 2, 3, 4], 10, 10) == [0, 1, 1, 0]
    assert packing.best_fit([5, 4, 4], [[1], [2], [3]], [1, 1, 2], 10, 5) == [0, 1, 0]


def test_mix_reaches_the_target_shares_and_is_repeatable(documents):
    rows = [(i, "word " * 20, "big" if i % 10 else "small") for i in range(6000)] + ODD
    mixed = mixing.mix_sources(documents(rows), {"big": 1.0, "small": 1.0}).collect()
    small = sum(r["source"] == "small" for r in mixed)
    assert abs(small / len(mixed) - 0.5) < 0.04 and abs(len(mixed) / 6000 - 1) < 0.06
    assert {r["source"] for r in mixed} == {"big", "small"} and {r["score"] for r in mixed} == {"kept"}
    again = mixing.mix_sources(documents(rows).repartition(7), {"big": 1.0, "small": 1.0}).collect()
    assert sorted((r["doc_id"], r["copy"]) for r in again) == sorted((r["doc_id"], r["copy"]) for r in mixed)
    counts = [sum(1 for r in mixed if r["doc_id"] == i) for i in range(0, 6000, 10)]
    mean = sum(counts) / len(counts)
    assert 0.8 < sum((c - mean) ** 2 for c in counts) / len(counts) / mean < 1.2  # as in a Poisson distribution
    assert mixing.mix_sources(documents([])).collect() == []


def test_large_rates_are_poisson_numbers_too(documents):
    rows = [(i, "word " * 20, "small") for i in range(400)] + [(1000 + i, "word " * 2000, "big") for i in range(400)]
    mixed = mixing.mix_sources(documents(rows), {"small": 1.0}).groupBy("doc_id").count().collect()
    counts = [r["count"] for r in mixed] + [0] * (400 - len(mixed))
    mean = sum(counts) / 400
    assert abs(mean - 101) < 2.5 and 0.8 < sum((c - mean) ** 2 for c in counts) / 400 / mean < 1.25


def test_languages_and_quality_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    model = langid.fit(docs.where("doc_id % 4 != 2"))
    held = langid.predict(docs.where("doc_id % 4 = 2"), model, ["doc_id", "lang"]).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in held) / len(held) > 0.97
    known = quality.text_statistics(docs).join(labels, "doc_id")
    model = quality.fit(known.where("doc_id % 5 != 0"))
    scores = quality.scored(known.where("doc_id % 5 = 0"), model, "quality").collect()
    assert all(0 <= r["score"] <= 1 for r in scores)
    assert sum((r["score"] >= 0.3) == (r["quality"] == 1) for r in scores) / len(scores) > 0.93


def test_a_text_is_predicted_alike_whatever_stands_beside_it(documents):
    words = {"de": "der und nicht das ist auf", "fr": "le des est dans pour que", "es": "el los una por con para"}
    labelled = documents([(0, "x", "s")]).sparkSession.createDataFrame(
        [(i, " ".join(words[lang].split()[i % 5 :]), lang) for lang in words for i in range(100)], "doc_id long, text string, lang string"
    )
    model = langid.fit(labelled)
    texts = ["el", "le", "x", "der", "é", "una"] * 3
    answers = lambda rows: {r["doc_id"]: tuple(r) for r in langid.predict(documents(rows).coalesce(1), model, ["doc_id"]).collect()}
    rows = [(i, text, "s") for i, text in enumerate(texts)]
    together = answers(rows)
    assert answers(rows[::-1]) == together
    alone = {i: answers([row])[i] for i, row in enumerate(rows[:6])}
    assert all(together[i][1] == alone[i][1] and abs(together[i][2] - alone[i][2]) < 1e-6 for i in alone)
    data = np.frombuffer("Día\tNº".encode(), np.uint8)
    both = langid.ngram_shares(np.concatenate([data, data[:4]]), np.array([0, len(data), len(data) + 4]))
    assert (both[0] == langid.ngram_shares(data, np.array([0, len(data)]))[0]).all()


def test_models_without_labels_and_odd_texts(documents):
    table = documents([*ODD, (1, "12 34", "s"), (2, "ok", "s")])
    model = langid.fit(table)
    found = {r["doc_id"]: r for r in langid.predict(table, model, ["doc_id"]).collect()}
    assert all(found[i]["lang_pred"] == "und" and not found[i]["accepted"] for i in (900, 901, 902, 1))
    assert found[2]["lang_pred"] == "en"
    assert langid.predict(table, langid.fit(table.where("false")), ["doc_id"]).where("lang_pred != 'und'").isEmpty()
    statistics = quality.text_statistics(table)
    blank = quality.fit(statistics.selectExpr("*", "cast(null as int) quality"))
    assert {r["score"] for r in quality.scored(statistics, blank).collect()} == {0.5}


PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body><nav><a href="/">%s</a></nav>
<div class="cookie-notice">We use cookies</div><p>Site slogan</p>%s<footer>&copy; site</footer>
<script>var x = "</p>";</script></body></html>"""


def test_main_text_of_pages(spark):
    article = "<article><header><h1>Head &amp; tail</h1></header><p>One\n  two<br>three<p>Four %s<div class=comments>nice!</div></article>"
    plain = "<div><p>Body of %s</p><p>and more of %s that is longer than the slogan</div>"
    rows = [(i, f"https://a.example/n/{i}", PAGE % (f"menu {i}", article % i)) for i in range(4)]
    rows += [(10 + i, f"https://b.example/{i}", PAGE % ("m", plain % (i, i))) for i in range(3)]
    rows += [(20, "https://c.example/1", PAGE % ("m", plain % (1, 1))), (21, None, None), (22, "", ""), (23, "x", "a < b"), (23, "x", "a < b")]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = [(r["page_id"], r["text"]) for r in pagediff.extract_main_text(table).collect()]
    texts = dict(found)
    assert len(found) == len(rows) and texts[21] == texts[22] == "" and texts[23] == "a < b"
    for i in range(4):
        assert texts[i] == f"Head & tail\nOne two\nthree\nFour {i}"
    for i in range(3):
        assert texts[10 + i] == f"Body of {i}\nand more of {i} that is longer than the slogan"
    assert "slogan" in texts[20]  # the only page of its site has nothing to compare with
    assert pagediff.extract_main_text(table.where("false")).collect() == []


def test_wrappers_of_a_page_do_not_hide_its_article():
    article = '<article><div class="entry-header"><h1>Head</h1></div><p>Body</p><form>Your mail</form></article>'
    comments = '<div id="comments"><article class="comment">Nice!</article></div>'
    around = ["<form action=x>%s</form>", '<div class="has-sidebar">%s</div>', '<div class="content sidebar">%s</div>', "<main><form>%s</form></main>"]
    for wrapper in [*around, '<section class="elementor-widget">%s</section>']:
        page = f"<html><body>{wrapper % ('<nav>Menu</nav>' + article + comments)}</body></html>"
        assert pagediff.main_text(pagediff.page_lines(page), []) == "Head\nBody"
    plain = "<body><form id=aspnetForm><div id=menu>Menu</div><div>Body without an article</div></form></body>"
    assert pagediff.main_text(pagediff.page_lines(plain), []) == "Body without an article"


def test_lines_of_main_that_pages_share_go():
    pages = [pagediff.page_lines(f"<main><p>Only page {i} says this much</p><p>Tell a friend</p></main>") for i in (1, 2)]
    assert pagediff.main_text(*pages) == "Only page 1 says this much"


def test_shared_lines_are_a_longest_common_subsequence():
    assert pagediff.shared_lines([1, 2, 3, 4, 5], [9, 2, 4, 3, 5]) in ({1, 2, 4}, {1, 3, 4})
    assert pagediff.shared_lines([7, 7, 7], [7, 7]) == {0, 1} and pagediff.shared_lines([], [1]) == set()
    assert re.match(pagediff.TOKEN, "<!-- a > b -->").group(0) == "<!-- a > b -->"


def test_quotes_forms_and_many_forms_on_a_page():
    text = lambda page: pagediff.main_text(pagediff.page_lines(page), [])
    assert text("<p title=it's>One</p><p>Two</p><p>It's three</p>") == "One\nTwo\nIt's three"
    assert text('<p title = "a > b" lang=\'x>y\'>One</p><a x="1" y="2') == 'One\n<a x="1" y="2'
    form = "<form><p>Tell us what you think, at whatever length you like</p><input name=x></form>"
    assert text(f"<p>Short</p>{form}") == "Short"
    assert text('<form><input name="__VIEWSTATE"><p>Short</p></form>') == "Short"
    start = time.monotonic()
    assert text("<p>Short</p>" + "<form action=x>a" * 20_000) == "Short"
    assert time.monotonic() - start < 5


def test_neighbours_do_not_depend_on_the_number_of_ranges(spark, rng):
    # Made-up pages without any element that states its purpose.
    lines = [sentence(rng, 4) for _ in range(12)]
    rows = []
    for i in range(150):
        frame = lines[i // 40 : i // 40 + 4]
        body = "".join(f"<div>{x}</div>" for x in [*frame[:2], sentence(rng, 6), *frame[2:], rng.choice(lines)])
        rows.append((i, f"https://h{i % 7 // 3}.example/{rng.choice('abc')}/{i % 50}", body))
    rows += [rows[3], (None, None, "<p>No id</p>"), (500, "x", None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for count in (1, 5, 64):
            spark.conf.set("spark.sql.shuffle.partitions", count)
            found.append(sorted(map(str, pagediff.extract_main_text(table).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] == found[2] and len(found[0]) == len(rows)


def test_shared_lines_are_a_longest_common_subsequence(rng):
    for _ in range(200):
        a, b = ([f"{rng.randint(0, 9)}" for _ in range(rng.randint(0, 12))] for _ in range(2))
        a, b = list(dict.fromkeys(a)), list(dict.fromkeys(b))  # lines that occur once can meet one line only
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        shared = [a[i] for i in sorted(pagediff.shared_lines(a, b))]
        assert len(shared) == best[-1][-1] and shared == [x for x in b if x in shared]
