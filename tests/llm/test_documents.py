"""Document operators against brute force and round trips, on small invented rows.

The rows include null, empty, blank and very long texts, ties, repeats and
columns whose names the operators use themselves.
"""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from revscope.llm import (
    bpe, exact_dedup, fingerprints, html_text, jobs, language, mixing, ngram_quality, simhash, toxicity, warc,
)
from revscope.llm.text import match_ids

TEXTS = [
    "The quick brown fox jumps over the lazy dog near the old stone bridge today",
    "the QUICK brown fox jumps over the lazy dog near the old stone bridge today",
    "The quick brown fox jumps over the lazy dog near the old stone bridge today!",
    "Élan vital", "élan vital", "", None, "   ", "one", "word " * 30_000, "the end of the end of the end",
]
COLUMNS = "doc_id long, text string, id string, tokens int, weight int, source string, lang string, digest string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1, 2, f"s{i % 2}", "en" if i % 3 else None, "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def low(text):
    return (text or "").encode().lower()


def test_exact_groups_keep_the_largest_id(docs, nothing):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[low(text)].append(i)
    want = {i: (max(g), len(g)) for g in groups.values() for i in g}
    assert {r.id: (r.keep_id, r.group_size) for r in exact_dedup.exact_groups(docs).collect()} == want
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {max(g) for g in groups.values()}
    assert exact_dedup.exact_groups(nothing).count() == 0


def test_near_duplicates_match_all_pairs(spark, nothing):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[:k] + ["changed"] * (k % 5) + words[k:]) for k in range(0, 400, 7)] + TEXTS
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, one in enumerate(prints):
            group[i] = min(group[j] for j, two in enumerate(prints) if (one ^ two).bit_count() <= 3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = simhash.near_duplicate_components(docs).collect()
    assert {r.id: r.component_id for r in found} == dict(enumerate(group))
    assert simhash.near_duplicate_components(nothing).count() == 0


# Invented rows with null ids, one id with two texts, and a fully repeated row.
SHARED_IDS = [
    (None, "blorgface you are"), (None, "a calm note about gardens"), (7, "blorgface again"), (7, "trains leave at nine today"),
    (8, "soup needs salt and time"), (8, "soup needs salt and time"), (9, "SOUP needs salt and time"), (None, "a calm note about gardens"),
]


def test_stages_judge_rows_that_share_an_id_by_their_text(spark):
    docs = spark.createDataFrame(SHARED_IDS, "doc_id long, text string")
    left = lambda found: sorted(((r.doc_id, r.text) for r in found.collect()), key=str)
    tagger = toxicity.ToxicTagger({"blorgface": 24.0}, -12.0, np.zeros((2, 2)))
    clean = toxicity.drop_toxic(docs, tagger)
    assert left(clean) == sorted((r for r in SHARED_IDS if "blorgface" not in r[1]), key=str)
    toxic = [r for r in SHARED_IDS if "blorgface" in r[1]]
    others = [(7, "trains leave at nine today"), (None, "a calm note about gardens")]
    assert left(exact_dedup.drop_exact_copies(docs)) == sorted([*toxic, *others, (9, "SOUP needs salt and time")], key=str)
    assert left(simhash.keep_one_per_component(docs)) == sorted([*toxic, *others, (8, "soup needs salt and time")], key=str)


def test_links_reach_across_cut_tiles(spark):
    prints = spark.createDataFrame([(1 << i | 1 << j,) for i in range(20) for j in range(i)], "print long")
    links = simhash.fingerprint_links(prints, 2, tile_rows=3)
    from revscope.llm.components import component_labels

    roots = {r.root for r in component_labels(links).collect()}
    assert roots == {3}


def test_sketches_estimate_likeness_and_merge(spark):
    rows = [(" ".join(map(str, range(3000))), " ".join(map(str, range(1000, 4000)))), ("a b", "a b"), (None, "  ")]
    both = spark.createDataFrame(rows, "a string, b string").select(
        fingerprints.sketch(F.col("a")).alias("a"), fingerprints.sketch(F.col("b")).alias("b")
    )
    got = both.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.containment(F.col("a"), F.col("b")))
    first, *others = got.collect()
    assert abs(first[0] - 0.5) < 0.1 and abs(first[1] - 2 / 3) < 0.1
    assert [tuple(o) for o in others] == [(1.0, 1.0)] * 2
    merged = both.select(fingerprints.merged(F.col("a"), F.col("b")) == F.sort_array(F.array_union("a", "b"))).first()
    assert merged[0]


def test_token_ids_equal_the_library_and_decode(docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, vocabulary = Tokenizer.from_file(path), bpe.Vocabulary.load(path)
    extra = ["It's <|endoftext|>ΟΔΟΣ ΣΑΣ İx I'm don’t 12345", "a" * 5000, "é ﬁ ẞ \x85x\xa0y", "😀😀👍🏽 :-) !!!"]
    odd = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(list(enumerate(extra, 100)), "i long, t string"))
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    for row in bpe.decode_documents(bpe.encode_documents(odd, vocabulary), vocabulary).collect():
        ids = library.encode(texts[row.id], add_special_tokens=False).ids
        assert list(memoryview(bytes(row.ids)).cast("I")) == ids
        assert row.text == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(nothing, vocabulary).count() == 0


def test_toxic_words_are_found_with_offsets(docs, nothing):
    # Invented texts; the insult is a made-up word.
    toxic = [f"w{i} v{i * 7 % 11} blorgface u{i % 5} end" for i in range(60)]
    tagger = toxicity.fit_tagger(toxic, [t.replace("blorgface ", "") for t in toxic])
    scores, spans = toxicity.tag_texts(tagger, ["such a Blorgface indeed", "such a nice day", None, "", "!?"])
    assert scores[0] > 0.7 and spans[0] == [(7, 16)]
    assert max(scores[1:]) < 0.3 and not any(spans[1:])
    assert toxicity.drop_toxic(docs, tagger).count() == len(TEXTS)
    assert toxicity.score_toxicity(nothing, tagger).count() == 0
    assert toxicity.tag_texts(toxicity.fit_tagger([], []), ["blorgface"])[0][0] < 0.01


def test_forward_backward_equals_enumeration():
    import itertools

    odds, move = np.array([[0.3, -1.2, 2.0]]), np.array([[0.5, -0.4], [0.1, 0.9]])
    paths = list(itertools.product((0, 1), repeat=3))
    weight = [np.exp(sum(o for o, t in zip(odds[0], p) if t) + sum(move[a, b] for a, b in zip(p, p[1:]))) for p in paths]
    want = [sum(w for w, p in zip(weight, paths) if p[i]) / sum(weight) for i in range(3)]
    marginal, pairs, total = toxicity._recursion(odds, np.ones((1, 3), bool), move)
    assert np.allclose(marginal[0], want) and np.isclose(pairs.sum(), 2) and np.isclose(total, np.log(sum(weight)))


def test_raking_meets_its_targets(spark, docs, nothing):
    cells = spark.createDataFrame([("a", "x", 90), ("a", "y", 10), ("b", "x", 40), ("b", "y", 60)], "source string, lang string, tokens long")
    target = lambda *shares: spark.createDataFrame(list(shares), "value string, share double")
    raked = mixing.rake(cells, {"source": target(("a", 0.3), ("b", 0.7)), "lang": target(("x", 0.5), ("y", 0.5))})
    held = {r.source: r.t for r in raked.groupBy("source").agg(F.sum(F.col("tokens") * F.col("weight")).alias("t")).collect()}
    assert held["a"] == pytest.approx(60, rel=0.01) and held["b"] == pytest.approx(140, rel=0.01)
    assert mixing.mixing_plan(docs).count() == len(TEXTS)
    assert mixing.sample_to_mix(docs).columns == docs.columns
    assert mixing.mixing_plan(nothing).count() == 0


def test_many_small_sources_reach_their_targets(spark):
    # Invented rows: 150 sources of unequal size, none with a hundredth of all tokens.
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("four words of text").alias("text"), F.lit("en").alias("lang"),
        F.concat(F.lit("s"), F.floor(150 * F.sqrt(F.col("id") / 30_000)).cast("int")).alias("source"),
    )
    even = docs.select(F.col("source").alias("value"), F.lit(1 / 150).alias("share")).distinct()
    cells = mixing.mixing_weights(docs, targets={"source": even})
    report = mixing.mix_report(cells, {"source": even}).collect()
    assert len(report) == 150
    # The rarest sources stay whole, at most a hundredth of the mix, so two values may fall short.
    assert sum(abs(r.reached_share - r.target_share) > 0.1 * r.target_share for r in report) <= 2
    kept = mixing.sample_to_mix(docs, targets={"source": even}).count()
    assert kept < 30_000 and mixing.sample_to_mix(docs).count() < 30_000


def test_documents_without_an_id_are_drawn_one_by_one(spark):
    docs = spark.range(4000).select(
        F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("text number "), "id").alias("text"),
        F.when(F.col("id") % 10 > 0, "web").otherwise("books").alias("source"), F.lit("en").alias("lang"),
    )
    assert 1000 < mixing.sample_to_mix(docs).count() < 3900


def test_registered_jobs_keep_rows_without_an_id_or_with_a_repeated_one(spark, tmp_path):
    """Invented rows: two null ids, one id with two texts, and a fully repeated row."""
    texts = [(None, "A b"), (None, "a B"), (4, "a b"), (4, "other"), (5, "other"), (5, "other"), (6, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.exact_duplicates(spark, str(tmp_path)).collect()
    want = [(i, hashlib.sha256(low(t)).hexdigest()) for i, t in texts]
    assert sorted(((r.doc_id, r.text_sha256) for r in found), key=str) == sorted(want, key=str)
    by_row = {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size, r.kept) for r in found}
    assert by_row[want[0]] == (4, 3, False) and by_row[want[2]] == (4, 3, True) and by_row[want[3]] == (5, 3, False)
    pages = spark.createDataFrame([(i, "u", t) for i, t in texts], "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    ids = [r.page_id for r in jobs.archived_pages(spark, str(tmp_path)).collect()]
    assert sorted(ids, key=str) == sorted((i for i, _ in texts), key=str)


def test_a_stray_document_barely_changes_the_sample(spark):
    # Invented rows: two sources and two languages, then one document of neither.
    rows = [(i, "a few words of text", "web" if i % 10 else "books", "en" if i % 4 else "de") for i in range(4000)]
    kept = []
    for stray in ([], [(-1, "lone words", None, None)], [(-1, "licensed words", "books", "de")]):
        docs = spark.createDataFrame(rows + stray, "doc_id long, text string, source string, lang string")
        kept.append({r.doc_id for r in mixing.sample_to_mix(docs).collect()} - {-1})
    assert len(kept[0]) > 1000
    assert all(len(kept[0] ^ other) < 40 for other in kept[1:])


def test_languages_by_words_and_character_runs(spark, nothing):
    rows = [(i, t, lang) for i in range(20) for t, lang in (("the house and the garden", "en"), ("das haus und der garten", "de"))]
    model = language.fit_language_model(spark.createDataFrame(rows, "k long, text string, lang string"), "lang", "k")
    assert language.predict(model, ["the gardens", "GARTENHAUS", None, "", "12 !"])[0] == ["en", "de", "und", "und", "und"]
    assert language.predict_languages(nothing, model).count() == 0
    untrained = language.fit_language_model(nothing, "lang", "doc_id")
    assert language.predict(untrained, ["the"]) == (["und"], [0.0])


def test_every_language_keeps_its_words(spark):
    # Made-up languages of 2,000 words each, spelt alike, so that only whole words tell them apart.
    def word(lang, i):
        return "".join("abcdefghij"[int(d)] for d in f"{(lang + 40 * i) * 7919 % 100_003:06d}")

    rows = [(f"l{lang:02d}", " ".join(word(lang, i) for i in range(2000))) for lang in range(40) for _ in range(2)]
    texts = spark.createDataFrame(rows, "lang string, text string").withColumn("k", F.monotonically_increasing_id())
    model = language.fit_language_model(texts, "lang", "k")
    asked = [" ".join(word(lang, i) for i in range(1990, 2000)) for lang in range(40)]
    assert language.predict(model, asked)[0] == [f"l{lang:02d}" for lang in range(40)]


def test_combining_marks_belong_to_words(spark):
    assert language.WORD.findall("हिन्दी, தமிழ் e\u0301te\u0301 \u0301 12") == ["हिन्दी", "தமிழ்", "e\u0301te\u0301"]
    rows = [(i, t, lang) for i in range(3) for t, lang in (("हिन्दी में", "hi"), ("मराठी मध्ये", "mr"))]
    model = language.fit_language_model(spark.createDataFrame(rows, "k long, text string, lang string"), "lang", "k")
    assert language.predict(model, ["में", "मध्ये", "\u0301"])[0] == ["hi", "mr", "und"]


def test_language_tables_equal_a_direct_count(spark):
    rows = [(1, "aba ab aba", "x"), (2, "ab b", "y"), (3, "Aba é", "y"), (4, "", "x"), (5, None, "y"), (6, "ab", None)]
    model = language.fit_language_model(spark.createDataFrame(rows, "k long, text string, lang string"), "lang", "k")
    words = {"x": ["aba", "ab", "aba"], "y": ["ab", "b", "aba", "é"]}
    for length in range(language.LONGEST_RUN + 1):
        found = {
            lang: Counter(r for w in own for r in ([f" {w} "[i:i + length] for i in range(len(w) + 3 - length)] if length else [w]))
            for lang, own in words.items()
        }
        table = model.runs[length] if length else model.words
        kept = [e for e in found["x"] | found["y"] if found["x"][e] + found["y"][e] > 1]
        assert set(table.place) == set(kept)
        totals = [sum(found[lang][e] for e in kept) + 0.5 * (len(kept) + 1) for lang in ("x", "y")]
        for e in kept:
            want = [np.log((found[lang][e] + 0.5) / total) for lang, total in zip(("x", "y"), totals)]
            assert np.allclose(table.get(e), want)


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain  text", "plain text"), ("<p>a<p>b", "a\n\nb"), ("a<br>b</i>", "a\nb"),
    ("<ul><li>a<li>b<ol start=3><li>c</ul>d", "- a\n- b\n\n  3. c\n\nd"),
    ("<head><title>t</title><body>x<script>if(a<b)</script><i hidden>no</i><b style='display:none'>no</b>", "x"),
    ("<table><tr><th>Name<th>N<tr><td>Long name<td>1</table>", "Name       N\nLong name  1"),
    ("<table><tr><th colspan=2>Both<th>C<tr><td>one<td>two<td>3</table>", "Both      C\none  two  3"),
    ("<table><tr><td rowspan=2>high<td>a<tr><td>b<tr><td>x<td>c</table>", "high  a\n      b\nx     c"),
    ("<table><tr><td colspan=2>much wider than both<td>C<tr><td>1<td>2<td>3</table>", "much wider than both  C\n1  2  3"),
    ("E = <math><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup><annotation>E=mc^2</annotation></math>", "E = mc2"),
    ("<svg><title/><desc>no</desc><path d=''/><text>Sales</text></svg> up", "Sales up"),
    ("<pre>  a\n   b</pre>&lt;&eacute;", "  a\n   b\n\n<é"), ("<div>" * 5000 + "deep", "deep"),
])
def test_visible_text_keeps_its_layout(html, text):
    assert html_text.render_html(html) == text


def test_archives_return_every_payload(spark, tmp_path):
    pages = [(1, "http://a/ b", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 3_000_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_archives(table, f"file://{tmp_path}/w")
    chunks = warc.read_archives(files, chunk_bytes=1 << 20).collect()
    payload = defaultdict(bytes)
    for c in sorted(chunks, key=lambda c: c.chunk_no):
        payload[c.record_id] += bytes(c.chunk)
        assert len(c.chunk) <= 1 << 20
        if c.record_type == "response":
            assert c.digest_so_far == warc.base32(hashlib.sha1(payload[c.record_id]).digest())
    last = {int(c.record_id): (c.record_type, c.refers_to, c.payload_bytes) for c in chunks if c.is_last}
    assert last == {1: ("response", None, 4), 2: ("revisit", "1", 4), 3: ("response", None, 0),
                    4: ("revisit", "3", 0), 5: ("response", None, 6_000_000)}
    assert payload["5"].decode() == "é" * 3_000_000


def test_one_id_with_two_payloads_loses_neither(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "A"), (5, "u", "A"), (5, "u", "B"), (6, "u", "B"), (0, "u", "C"), (5, "u", "C")],
                                  "page_id long, url string, html string")
    records = warc.read_archives(warc.write_archives(pages, f"file://{tmp_path}/w")).collect()
    found = sorted((r.record_id, r.record_type, r.refers_to or "", bytes(r.chunk)) for r in records)
    assert found == [("0", "response", "", b"C"), ("1", "response", "", b"A"), ("5", "response", "", b"B"),
                     ("5", "revisit", "0", b""), ("5", "revisit", "1", b""), ("6", "revisit", "5", b"")]


def test_junk_is_more_perplexing_than_trusted_text(spark, nothing):
    good = [(i, f"the cat {'sat' if i % 2 else 'ran'} on the mat and the dog slept") for i in range(50)]
    model = ngram_quality.fit_ngram_model(spark.createDataFrame(good, "doc_id long, text string"))
    new = [(1, "the dog sat on the mat"), (2, "mat%% the## ON$$ dog"), (3, None)]
    rows = ngram_quality.perplexities(spark.createDataFrame(new, "doc_id long, text string"), model).collect()
    found = {r.id: r.perplexity for r in rows}
    assert found[1] * 3 < found[2] and found[3] is None
    assert ngram_quality.perplexities(nothing, model).count() == 0
    # Every word has a chance, and all chances after a word sum to one, those of unknown words included.
    words = {r.word: r for r in model.words.collect()}
    gain = dict(zip(model.frequent.tolist(), model.frequent_gain)) | {r.key: r.gain for r in model.gains.collect()}
    start = ngram_quality._Words().keys_of("the")[1:2]
    backoff = words[int(start.view(np.int64)[0])].backoff
    total = len(words) * ngram_quality.UNKNOWN_PER_KNOWN * backoff * np.exp(model.unknown)
    for word, row in words.items():
        pair = ngram_quality.pair_keys(start, np.array([word]).view(np.uint64)).view(np.int64)[0]
        total += backoff * row.follow * np.exp(gain.get(int(pair), 0))
    assert total == pytest.approx(1, abs=0.001)


def test_rare_trusted_words_beat_invented_ones(spark):
    # Made-up words: 8,000 that trusted text has once or twice, and some it has not.
    def word(i, ending):
        return "".join(chr(97 + i // 26**k % 26) for k in range(3)) + ending

    rows = [(i, " ".join(word(i * 20 + k, "a") for k in range(20))) for i in range(400)]
    rows += [(i + 400, text) for i, text in rows[:200]]
    model = ngram_quality.fit_ngram_model(spark.createDataFrame(rows, "doc_id long, text string"))
    new = [(1, " ".join(word(i * 20 + 7, "a") for i in range(250, 390, 7))), (2, " ".join(word(i, "b") for i in range(20)))]
    found = ngram_quality.perplexities(spark.createDataFrame(new, "doc_id long, text string"), model).collect()
    real, invented = (r.perplexity for r in sorted(found, key=lambda r: r.id))
    assert real * 1.2 < invented


def test_perplexity_does_not_depend_on_how_bigrams_travel(spark, monkeypatch):
    words = "the cat sat on a mat while one dog ran far over that old hill".split()
    rows = [(i, " ".join(words[(i * k) % len(words)] for k in range(12))) for i in range(30)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")

    def found(share):
        monkeypatch.setattr(ngram_quality, "FREQUENT_SHARE", share)
        model = ngram_quality.fit_ngram_model(texts.filter("doc_id % 2 = 0"))
        return {r["id"]: (r["tokens"], r["perplexity"]) for r in ngram_quality.perplexities(texts, model).collect()}

    sent, joined = found(0), found(0.02)
    assert len(sent) == len(rows)
    for key, (tokens, perplexity) in sent.items():
        assert joined[key] == (tokens, pytest.approx(perplexity))


def test_perplexity_equals_a_plain_calculation(spark):
    words = "the cat sat on a mat while one dog ran far over that old hill".split()
    texts = [[words[(i * k + k // 3) % len(words)] for k in range(12)] for i in range(30)]
    counts = Counter(pair for t in texts for pair in zip(["", *t], [*t, ""]))
    cuts = ngram_quality._discounts(Counter(counts.values()))

    def chance(first, second):
        after = {b: n for (a, b), n in counts.items() if a == first}
        backoff = sum(cuts[min(n, 3) - 1] for n in after.values()) / sum(after.values()) if after else 1
        kinds = sum(b == second for _, b in counts)
        follow = (kinds - 0.5 if kinds else 0.5 / ngram_quality.UNKNOWN_PER_KNOWN) / len(counts)
        n = after.get(second, 0)
        return (n - cuts[min(n, 3) - 1] if n else 0) / max(sum(after.values()), 1) + backoff * follow

    model = ngram_quality.fit_ngram_model(spark.createDataFrame([(" ".join(t),) for t in texts], "text string"))
    new = [*texts, "the new dog sat on that hill".split(), "old old old old mat".split()]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(new)], "doc_id long, text string")
    found = {r.id: r.perplexity for r in ngram_quality.perplexities(docs, model).collect()}
    for i, t in enumerate(new):
        logs = [np.log(chance(*pair)) for pair in zip(["", *t], [*t, ""])]
        assert found[i] == pytest.approx(np.exp(-np.mean(logs)))
    model.release()


def test_looked_up_words_travel_in_few_bytes(spark):
    # Made-up words, each in one trusted text only.
    texts = spark.range(400).selectExpr("id doc_id", "concat_ws(' ', transform(sequence(1, 200), k -> "
                                        "translate(cast(id * 200 + k as string), '0123456789', 'abcdefghij'))) text")
    model = ngram_quality.fit_ngram_model(texts)
    rows = ngram_quality.document_blocks(texts.coalesce(1), model).filter("keys is not null").collect()
    keys = np.concatenate([ngram_quality.unpacked(r["keys"]) for r in rows])
    assert len(keys) > 400 * 200 and len(rows) <= model.shards
    sent = sum(len(zlib.compress(r["keys"] + r["values"], 1)) for r in rows)
    assert sent < 9 * len(keys)
    model.release()


@pytest.mark.parametrize("kind", ["long", "int", "string"])
def test_rows_are_matched_by_id(spark, kind):
    keys = [None, None, 0, 1, -1, 7, 8, 8, 32767, 32768, 32769, -32768, 65536, 2**31 - 1]
    wanted = [None, 1, 8, 32768, -32768, 2**31 - 1]
    docs = spark.createDataFrame([(k, "x", "y") for k in keys], "doc_id long, block string, id string")
    docs = docs.withColumn("doc_id", F.col("doc_id").cast(kind))
    ids = spark.createDataFrame([(k,) for k in wanted * 2], "id long").select(F.col("id").cast(kind).alias("id"))
    for how, inside in (("left_semi", True), ("left_anti", False)):
        found = match_ids(docs, "doc_id", ids, how)
        assert found.columns == docs.columns
        got = [r["doc_id"] if r["doc_id"] is None else int(r["doc_id"]) for r in found.collect()]
        assert sorted(got, key=str) == sorted((k for k in keys if (k in wanted) == inside), key=str)
