"""Every operator against a plain version or held-out rows, on small made-up texts
that include nulls, empty and long texts, ties and repeated rows."""

import hashlib
import json
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dispatchlake.llm import (bpe, extraction, language, licenses, near_duplicates, packing, quality, repeats,
                              samples, topk, toxicity)

# Made up for the tests: words of nonsense syllables.
SYLLABLES = {"xx": ["ba", "lo", "mi", "tur", "en"], "yy": ["zhe", "ñu", "krá", "ix", "ov"]}
COLUMNS = "doc_id long, text string, score string, kept string, label string, node string"


def words(n, seed, lang="xx"):
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 4))) for _ in range(n))


PASSAGE = words(90, 1)
TEXTS = [None, "", " \n\t ", "ba", "!!! ???", PASSAGE, PASSAGE, words(30, 2) + PASSAGE[5:260] + words(40, 3),
         words(20000, 4), "lo " * 300, "Σας ΟΔΟΣ\x1c 안녕 🎉 it's\r\n\n  <|endoftext|> x", "\n".join(["ba lo mi."] * 30),
         PASSAGE.replace("mi", "en", 1), "é" * 150, words(12, 5)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s", "k", "l", "n") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "lo mi", None, None, None, None)], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_bpe_equals_the_library_and_decodes(docs, nothing):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        spec = bpe.tokenizer_json(name)
        library = Tokenizer.from_str(spec)
        rows = bpe.encode_and_decode(docs, spec).join(docs.select("doc_id", "text"), "doc_id").collect()
        assert rows
        for row in rows:
            ids = library.encode(row.text or "", add_special_tokens=False).ids
            assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
            assert row.decoded == library.decode(ids, skip_special_tokens=False)
        assert bpe.encode_and_decode(nothing, spec, digests=True).count() == 0


def test_toxicity_separates_held_out_texts(spark, docs, nothing):
    # The insult is an invented word.
    text = lambda i: words(40, 100 + i) + (" grumpf " + words(5, i) if i % 4 == 0 else "")
    rows = spark.createDataFrame([(text(i), int(i % 4 == 0)) for i in range(400)], "text string, toxic int")
    models = toxicity.train_toxicity(rows)
    fresh = spark.createDataFrame([(i, text(i)) for i in range(1000, 1100)], "doc_id long, text string")
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0)
               for r in toxicity.rate_toxicity(fresh, models).collect())
    rated = toxicity.rate_toxicity(docs, models).collect()
    assert len(rated) == docs.count() and all(0 <= r.score <= 1 for r in rated)
    untaught = toxicity.train_toxicity(rows.limit(0))
    assert {r.score for r in toxicity.rate_toxicity(docs, untaught).collect()} == {0.5}
    assert toxicity.rate_toxicity(nothing, models).count() == 0


def test_toxicity_learns_rare_insults_from_all_rows(spark):
    # Ten invented insults, each in one text of a hundred.
    text = lambda i: words(30, 5000 + i) + (f" grumpf{'abcdefghij'[i // 10 % 10]} " + words(5, i) if i % 10 == 0 else "")
    rows = spark.createDataFrame([(text(i), int(i % 10 == 0)) for i in range(2000)], "text string, toxic int")
    models = toxicity.train_toxicity(rows, max_rows=100)
    assert {f"grumpf{c}" for c in "abcdefghij"} <= models.ratios.keys()


def test_toxicity_counts_insults_that_always_stand_in_one_phrase(spark):
    # The insult is invented and always follows the same word; the other invented word stands in copies of one text.
    rows = [(words(30, i) + (" lo grumpf lo" if i % 10 == 0 else ""), int(i % 10 == 0)) for i in range(600)]
    rows += [(words(30, seed) + " lo knurz lo", 1) for seed in (9001, 9002) for _ in range(50)]
    models = toxicity.train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert models.ratios["grumpf"] > 1 and "knurz" not in models.ratios


def test_licenses_are_found_by_wording(spark, docs, nothing):
    # Notices as authors might write them.
    given = {"x\nReleased under the MIT license\ny": ["MIT"],
             "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0": ["Apache-2.0"],
             licenses.GRANTS["ISC"].replace("software", "program"): ["ISC"],
             licenses.GRANTS["MIT"].replace(", ", ",\n"): ["MIT"],
             "The license of this text is unknown.": []}
    rows = spark.createDataFrame([(t,) for t in given], "text string")
    for row in licenses.find_licenses(rows).collect():
        assert [x.license for x in row.licenses] == given[row.text], row.text
    assert {len(r.licenses) for r in licenses.find_licenses(docs).collect()} == {0}
    assert licenses.find_licenses(nothing).count() == 0


def test_licenses_are_found_within_sentences_and_comments(spark):
    # Notices as authors might write them.
    gpl = licenses.GRANTS["GPL-3.0"]
    given = {"Written in 2020 by the team and others. Licensed under the MIT License.": ["MIT"],
             "All of what we wrote here in these years is released under the ISC License and may be passed on": ["ISC"],
             "# Copyright us\n#\n# " + licenses.GRANTS["MIT"].replace(", ", ",\n# ") + "\n#\n# More": ["MIT"],
             "/*\n * " + gpl.replace(" it ", " it\n * ") + "\n */": ["GPL-3.0"],
             "Copyright us. " + licenses.GRANTS["BSD-3-Clause"] + " As is.": ["BSD-3-Clause"],
             "Copyright us.\n\n" + licenses.GRANTS["BSD-2-Clause"].replace(" 2.", "\n\n2.") + "\n\nAs is.": ["BSD-2-Clause"],
             "We used it, licensed under the terms of the contract with our members, for years.": []}
    given |= {f"Some words before. {text} Some words after.": [name] for name, text in licenses.GRANTS.items()}
    rows = spark.createDataFrame([(t,) for t in given], "text string")
    got = {r.text: [x.license for x in r.licenses] for r in licenses.find_licenses(rows).collect()}
    assert got == given


def test_licenses_of_tags_titles_and_lists(spark):
    # Notices as authors might write them.
    given = {"# SPDX-License-Identifier: MIT\nimport os": ["MIT"],
             "// SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
             "SPDX-License-Identifier: (MIT OR Apache-2.0) AND CC-BY-NC-SA-4.0": ["Apache-2.0", "CC-BY-NC-SA-4.0", "MIT"],
             "MIT License\n\nCopyright us": ["MIT"], "The MIT License (MIT)": ["MIT"], "License: BSD-3-Clause": ["BSD-3-Clause"],
             "It is licensed under GPLv3.": ["GPL-3.0"], "It is released under the GNU LGPL v2.1, as is.": ["LGPL-2.1"],
             "Dual-licensed: MIT License or Apache License, Version 2.0": ["Apache-2.0", "MIT"],
             "Our code is licensed under either of the Apache License, Version 2.0, the MIT License or the ISC License.":
                 ["Apache-2.0", "ISC", "MIT"],
             "Not licensed under the MIT License.": [], "It was never released under the ISC License": [],
             "This isn't licensed under GPLv3, but licensed under GPLv2.": ["GPL-2.0"],
             "We compared the MIT License and the ISC License at length.": [],
             "The film was released under another title, and MIT students saw it.": []}
    rows = spark.createDataFrame([(t,) for t in given], "text string")
    got = {r.text: [x.license for x in r.licenses] for r in licenses.find_licenses(rows).collect()}
    assert got == given


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "VECTOR_BLOCK", 60)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 3)
    r = np.random.default_rng(0)
    vectors = [r.normal(size=8).round(1).tolist() for _ in range(200)]
    vectors[10:30] = [vectors[5]] * 20
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] * 8]
    rows = [*enumerate(vectors), *enumerate(odd, 1000), (None, vectors[0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, topk.top_products(table, F.col("vec_id") % 20 == 0).collect()))
    whole = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int)
    want = []
    for q in range(0, 200, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == want
    assert topk.top_products(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_languages_of_held_out_texts(spark, docs, nothing):
    rows = spark.createDataFrame([(words(30, i, lang), lang) for i in range(150) for lang in SYLLABLES],
                                 "text string, lang string")
    network = language.train_languages(rows)
    fresh = spark.createDataFrame([(words(8 + i * 20, 900 + i, lang), lang) for i in range(20)
                                   for lang in SYLLABLES], "text string, lang string")
    assert all(r.lang == r.lang_pred for r in language.identify_languages(fresh, network).collect())
    rated = language.identify_languages(docs, network).collect()
    assert len(rated) == docs.count()
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or "")) for r in rated)
    assert {r.lang_pred for r in language.identify_languages(docs, None).collect()} == {"und"}
    # Fractions, powers and circled figures are no letters.
    signs = spark.createDataFrame([("½ ²",), ("① ⅷ _",), ("½ ba",)], "text string")
    assert [r.lang_pred == "und" for r in language.identify_languages(signs, network).collect()] == [True, True, False]
    assert language.identify_languages(nothing, network).count() == 0


def test_samples_hold_one_row_for_each_text(spark):
    rows = spark.createDataFrame([("lo", "xx")] * 500 + [("lo", "aa")] + [(f"mi {i}", "yy") for i in range(50)],
                                 "text string, lang string")
    sample = samples.one_of_each(samples.bounded_sample(rows, 1000)).collect()
    assert len(sample) == 51 and ("lo", "xx") in sample
    # A language with few texts is not crowded out by others.
    rows = rows.unionByName(spark.createDataFrame([(f"tur {i}", "zz") for i in range(3000)], "text string, lang string"))
    few = samples.one_of_each(samples.bounded_sample(rows, 60, "text", "lang", 40))
    counts = {r.lang: r["count"] for r in few.groupBy("lang").count().collect()}
    assert 25 <= counts["yy"] <= 50 and 20 <= counts["zz"] <= 120 and counts["xx"] == 1


def plain_repeats(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    for d in data:
        gone = np.zeros(len(d) + 1, int)
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = 1
        kept = bytes(b for b, g in zip(d, gone, strict=False) if not g)
        yield len(d), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()


def test_repeats_equal_brute_force(spark, docs, nothing):
    texts = [*TEXTS[:8], *TEXTS[9:], PASSAGE[:199], PASSAGE[7:207] + "x", "y" + PASSAGE[7:206],
             *(words(9, i) + PASSAGE[i:i + 230] for i in range(0, 90, 9))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in repeats.remove_repeats(rows, digests=True).collect()}
    assert [got[i] for i in range(len(texts))] == list(plain_repeats(texts))
    assert repeats.remove_repeats(docs).count() == docs.count()
    assert repeats.remove_repeats(nothing).count() == 0


def test_packing_is_gapless_and_close_to_the_bound(docs, nothing):
    spec = bpe.tokenizer_json("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, spec).collect()
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for placed in bins.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 2048
    assert sum(r.piece == 0 for r in rows) == docs.count()
    assert len(bins) <= sum(r.length for r in rows) / 2048 + 2
    assert packing.pack_documents(nothing, spec).count() == 0
    sizes = np.random.default_rng(2).integers(1, 2048, 3000)
    assert packing.pack(sizes)[0].max() + 1 <= 1.01 * sizes.sum() / 2048 + 1


def test_main_text_of_pages(spark):
    # Made-up pages of two templates.
    blog = ('<html><head><title>t</title></head><body><header>Site</header><div class="cookie notice">ok?</div>'
            '<div id="post-{0}"><h1>T {0} &amp; more</h1><p>One  two<br>three<p>Four <b>five</b>{1}</div>'
            '<div class="comments"><p>first!</div><form>mail</form><footer>end</body></html>')
    news = ("<nav>a b</nav><article><h2>N{0}</h2><script>var x='<p>';</script><p>a&lt;b</p><!-- no --><aside>ad</aside>"
            "</article><footer>f</footer>")
    pages = [(i, "http://blog.example/%d" % i, blog.format(i, "<ul><li>x<li>y</ul>" * (i % 2))) for i in range(6)]
    pages += [(i, "https://news.example", news.format(i)) for i in range(6, 9)]
    pages += [(20, None, None), (21, "", ""), (22, None, "plain <b>words</b>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extraction.extract_text(table).collect()}
    for i in range(6):
        assert got[i] == f"T {i} & more\nOne two three\nFour five" + "\nx\ny" * (i % 2)
    assert got[7] == "N7\na<b" and got[20] == got[21] == "" and got[22] == "plain words"
    assert extraction.extract_text(table.limit(0)).count() == 0
    wrapper = extraction.infer_wrappers(table).where("host = 'blog.example'").first()
    assert '"?"' in wrapper.wrapper and json.loads(wrapper.wrapper) and wrapper.article.endswith("div.post-0")


def test_articles_keep_titles_and_parts_with_telling_names(spark):
    # Made-up pages: an unmarked post, a marked article and a post that is mostly a list.
    post = ('<body class="has-sidebar"><div class="top">Site</div><div class="post"><h1>T{0}</h1><div class="entry">'
            '<p>One {0} two three four</p><section id="search">Find {0}</section></div></div>'
            '<div class="sidebar"><p>side {0}</p></div></body>')
    marked = '<body><article><h2 id="related-work">Related {0}</h2><div class="notice">N{0}</div></article></body>'
    listed = '<body><div class="post"><h1>L{0}</h1><p>Intro {0}</p><ul><li>a long item {0}<li>a longer item {0}</ul></div></body>'
    want = {"post": "T{0}\nOne {0} two three four\nFind {0}", "marked": "Related {0}",
            "listed": "L{0}\nIntro {0}\na long item {0}\na longer item {0}"}
    pages = [(f"http://{name}.example/{i}", html.format(i)) for i in range(4)
             for name, html in (("post", post), ("marked", marked), ("listed", listed))]
    for row in extraction.extract_text(spark.createDataFrame(pages, "url string, html string")).collect():
        name, number = re.match(r"http://(\w+).example/(\d)", row.url).groups()
        assert row.text == want[name].format(number)


def test_pages_without_head_end_within_a_form_or_with_adverts(spark):
    # Made-up pages, each kind on a host of its own.
    body = "<article><h1>T{0}</h1><p>One {0} two three four five</p>%s<p>Six {0} seven</p></article>"
    alien = ('<div class="ad">Buy {0}</div><section class="comments"><p>First {0}!</section>'
             '<div class="cookie notice">Accept {0}</div><ul class="comment-list"><li>me too</ul>'
             '<div class="ad-slot x1">Now</div><form>Your mail <input></form><p id="search">Kept {0}</p>')
    kinds = {"headless": "<html><head><title>t</title><body>" + body % "",
             "bare": "<head><meta charset=utf-8><title>t</title><div>" + body % "" + "</div>",
             "form": '<body><form id="aspnet"><label>Find</label><select><option>x</select><nav>n</nav>' + body % ""
                     + "<button>Go</button></form>",
             "adverts": "<body>" + body % alien,
             "unmarked": '<body><div class="post">' + (body % alien).replace("article>", "div>") + "</div>",
             "mostly": '<body><article><h1>T{0}</h1><div class="notice"><p>All that is said {0} is said here</div></article>'}
    plain = "T{0}\nOne {0} two three four five\n%sSix {0} seven"
    want = dict.fromkeys(kinds, plain % "") | dict.fromkeys(["adverts", "unmarked"], plain % "Kept {0}\n") | {
        "mostly": "T{0}\nAll that is said {0} is said here"}
    pages = [(f"http://{kind}.example/{i}", html.format(i)) for kind, html in kinds.items() for i in range(3)]
    for row in extraction.extract_text(spark.createDataFrame(pages, "url string, html string")).collect():
        kind, number = re.match(r"http://(\w+).example/(\d)", row.url).groups()
        assert row.text == want[kind].format(number), kind


def plain_counts(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    at = defaultdict(list)
    for i in range(len(found) - 4):
        at[tuple(found[i:i + 5])].append(i)
    covered = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(5)}
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_quality_counts_and_verdicts(spark, docs, nothing):
    for row in quality.judge(docs).collect():
        assert tuple(row.quality)[:5] == plain_counts(row.text)
        assert not (row.base_failed and row.kept)
    good = [(words(50, i) + ".", True) for i in range(300)]
    bad = [("## ".join(words(50, i).split(" ")), False) for i in range(30)]
    bad += [(words(50, i).upper(), False) for i in range(30)]
    rated = quality.judge(spark.createDataFrame(good + bad, "text string, fine boolean")).collect()
    assert all(r.kept == r.fine for r in rated)
    assert quality.judge(nothing).count() == 0
    # Long words, or many figures, are alone with their bad vote, and the other rules outvote it.
    lone = [(" ".join(a + b for a, b in zip(words(60, i).split(), words(60, -i).split())) + "xxxx", True) for i in range(1, 9)]
    lone += [(" ".join(f"{w}{i}" for w in words(60, i).split()), True) for i in range(1, 9)]
    rated = quality.judge(spark.createDataFrame(good + bad + lone, "text string, fine boolean").withColumn(
        "votes", F.lit(0))).collect()
    assert all(r.kept == r.fine for r in rated)
    against = [r for r in quality.measure(spark.createDataFrame(lone, "text string, fine boolean")).select(
        quality.votes(F.col("quality")).alias("v")).collect() if -1 in r.v]
    assert against and all(r.v.count(-1) == 1 for r in against)


def test_near_duplicates_equal_brute_force(spark, docs, nothing, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    texts = [words(80, i) for i in range(20)]
    for i in range(60):
        copy = texts[i % 3].split(" ")
        for k in range(i % 5):
            copy[(i * 7 + k * 31) % 80] = f"new{i}"
        texts.append(" ".join(copy))
    grams = [near_duplicates.ngrams(t) for t in texts]
    alike = lambda a, b: len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b))
    want = [len({texts[j] for j, b in enumerate(grams) if texts[i] != texts[j] and alike(a, b)})
            for i, a in enumerate(grams)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(rows).collect()}
    assert [got[i].n_links for i in range(len(texts))] == want
    assert all(got[i].class_id == i for i in range(3, 20))
    assert near_duplicates.near_duplicates(docs).count() == docs.count()
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_words_end_at_any_punctuation_and_ideographs_are_words():
    grams = lambda text: set(near_duplicates.ngrams(text).tolist())
    plain = 'lo mi "ba tur" en - ñu krá ix ov zhe'
    assert grams(plain) == grams("lo\u00a0mi “ba tur” en—ñu krá\u2003ix ov… zhe") and len(grams(plain)) == 6
    # Made-up lines of ideographs, of which one changes.
    line = "".join(chr(0x4E00 + 7 * i) for i in range(300))
    one, other = grams(line), grams(line[:150] + "龍" + line[151:])
    assert len(one) == 296 and len(one & other) == 291
    assert len(grams("हिन्दी में लिखा हुआ पाठ")) == 1


def test_pipeline_keeps_one_clean_copy(spark, scratch):
    import corpus_pipeline

    texts = [words(60, i) + "." for i in range(40)] + [words(60, 1) + ".", None, "ba", "## " * 50]
    rows = spark.createDataFrame([(i, t, "xx", "s", 1, "c") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long, kept string")
    folder = f"{scratch}/pipeline"
    rows.write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    assert sorted(1 if r.doc_id == 40 else r.doc_id for r in packed) == list(range(40))


def test_pipeline_keeps_documents_without_any_language(spark):
    import corpus_pipeline

    rows = spark.createDataFrame([(1, "lo mi ba", None), (2, "12 !?", None), (3, None, None)],
                                 "doc_id long, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.keep_known_languages(spark, rows, "").collect()] == [
        (1, "lo mi ba", None)]
