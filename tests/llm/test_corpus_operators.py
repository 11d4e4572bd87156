"""Corpus operators on small made-up texts, against plain versions that look at every possibility."""

import collections
import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadledger.llm import contamination, copies, fluency, language, licenses, near, pages, quality, repeats, tokens

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


def sentence(rng, n):
    return " ".join(rng.choice(["river", "stone", "Été", "cloud", "paper", "night", "seven", "glass", "7", "door"]) + str(rng.randrange(50))
                    for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base, passage = sentence(rng, 200), sentence(rng, 90)
    return [None, "", "   \n", "one", "ONE", "a" * 900, "xyz" * 400, base, base, base.translate({v: k for k, v in FOLD.items()}), base.replace("river", "water", 1),
            sentence(rng, 60) + " " + passage, passage + "\n" + sentence(rng, 60), sentence(rng, 300), "Ünï  \t日本 <|endoftext|> it's",
            *[sentence(rng, 40) for _ in range(10)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # An extra column, and names that the operators also use.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, score string, n_words int")


def test_contamination_matches_search_at_every_place(spark, docs, texts):
    items = [(1, " ".join(words(texts[11])[62:80])), (2, "one"), (3, None), (4, "never seen words at all"), (5, "one")]
    found = contamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    for row in found.collect():
        text, hit, held = words(texts[row.doc_id]), set(), set()
        for item, item_text in items:
            w = words(item_text)
            n = min(10, len(w))
            for window in {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if w else ():
                for k in range(len(text) - n + 1):
                    if tuple(text[k:k + n]) == window:
                        hit.update(range(k, k + n))
                        held.add(item)
        assert {k for s in row.spans for k in range(s.start, s.end)} == hit
        assert (set(row["items"]), row.n_words) == (held, len(text))


def test_repeats_match_a_count_of_every_string(docs, texts):
    data = {i: (t or "").encode() for i, t in enumerate(texts)}
    seen = collections.Counter(b[k:k + 400] for b in data.values() for k in range(len(b) - 399))
    for row in repeats.remove_repeats(docs).collect():
        whole = data[row.doc_id]
        gone = {j for k in range(len(whole) - 399) if seen[whole[k:k + 400]] > 1 for j in range(k, k + 400)}
        assert bytes(row.kept) == bytes(b for k, b in enumerate(whole) if k not in gone)
        assert (row.n_removed, row.n_spans) == (len(gone), sum(k - 1 not in gone for k in gone))


def test_copies_keep_the_largest_id(docs, texts):
    same = collections.defaultdict(list)
    for i, text in enumerate(texts):
        same[(text or "").translate(FOLD)].append(i)
    for row in copies.mark_copies(docs).collect():
        text = (texts[row.doc_id] or "").translate(FOLD)
        assert (row.keep_id, row.group_size, row.kept) == (max(same[text]), len(same[text]), row.doc_id == max(same[text]))
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert copies.drop_copies(docs.union(docs)).count() == len(same)


def test_near_duplicates_join_edited_copies_only(docs):
    classes = {row.doc_id: row.class_id for row in near.near_duplicates(docs).collect()}
    assert {i for i, c in classes.items() if c == 7} == {7, 8, 9, 10}
    assert classes[3] == classes[4] == 3
    assert all(classes[i] == i for i in (0, 1, 2, 5, 6, 11, 12, 13, *range(15, 25)))


def test_near_duplicates_join_a_family_without_a_common_original(spark):
    rng = random.Random(11)
    version, family = sentence(rng, 300).split(), []
    for i in range(250):  # each has a similarity of 0.83 to the one before
        at = rng.randrange(277)
        version = version[:at] + sentence(rng, 23).split() + version[at + 23:]
        family.append((i, " ".join(version)))
    found = near.near_duplicates(spark.createDataFrame(family, "doc_id long, text string")).collect()
    assert {row.class_id for row in found} == {0}


def test_near_duplicates_join_copies_with_a_repeated_line(spark):
    rng, rows = random.Random(12), []
    for i in range(0, 80, 2):
        text, line = sentence(rng, 104), sentence(rng, 17)  # the line adds 21 shingles to 100
        rows += [(i, text), (i + 1, f"{text} " + f"{line}\n" * 50)]
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(row.class_id == row.doc_id // 2 * 2 for row in found)


def test_tokens_equal_the_library_and_decode_exactly(docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, library = tokens.read_tokenizer(file), Tokenizer.from_file(file)
    for row in tokens.decode_ids(tokens.encode_texts(docs, tokenizer), tokenizer).collect():
        assert row.ids == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.decoded == (texts[row.doc_id] or "")


def test_language_of_unseen_and_odd_texts(spark):
    known = [("the house and the garden of the king with water", "en"), ("das haus und der garten des königs mit wasser", "de")] * 3
    profiles = language.learn_profiles(spark.createDataFrame([*known, (None, "en"), ("text", None)], "text string, lang string"))
    rows = spark.createDataFrame([("the garden and the water",), ("der garten und das wasser",), (None,), ("12 !",)], "text string")
    assert [r.lang_pred for r in language.identify_language(rows, profiles).collect()] == ["en", "de", "und", "und"]


def test_quality_on_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(w + "$$$" * (i % 3 == 0) for w in sentence(rng, 40).split()), int(i % 3 != 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    net = quality.learn_quality(labelled.drop("quality"), labelled.where("doc_id < 300").drop("text"))
    scored = quality.score_quality(labelled.where("doc_id >= 300"), net).collect()
    assert sum((r.score >= 0.5) == bool(r.quality) for r in scored) >= 98
    assert 0 <= quality.score_quality(spark.createDataFrame([(None,)], "text string"), net).first().score <= 1


def test_fluency_counts_tokens_exactly(docs, texts):
    learn = {i: i % 3 > 0 for i in range(len(texts))}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(FOLD)) + [None] for i, t in enumerate(texts)}
    counts = collections.Counter(w for i, ws in split.items() if learn[i] for w in ws)
    scored = fluency.score_texts(docs.withColumn("learn", F.col("doc_id") % 3 > 0)).collect()
    assert len(scored) == len(texts)
    for row in scored:
        ws = split[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(ws), sum(w in counts for w in ws), sum(counts.values()))
        assert row.score <= 0


def test_fluency_does_not_depend_on_the_size_of_a_broadcast(docs, monkeypatch):
    monkeypatch.setattr(fluency, "RANGE_BYTES", 2000)
    learn, scores = docs.withColumn("learn", F.col("doc_id") % 3 > 0), []
    for most in (1 << 30, 1 << 13):
        monkeypatch.setattr(fluency, "MOST_BITS", most)
        scores.append({row.doc_id: row.score for row in fluency.score_texts(learn).collect()})
    assert scores[0] == scores[1]


def test_licenses_in_the_middle_of_texts(spark):
    rng = random.Random(1)
    notices = spark.createDataFrame(licenses.NOTICES, "license string, notice string")
    rows = [(i, f"{sentence(rng, i)}. {notice}. {sentence(rng, 9)}", name) for i, (name, notice) in enumerate(licenses.NOTICES)]
    rows += [(90, None, None), (91, "", None), (92, sentence(rng, 50), None)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string, name string"), notices).collect()
    assert {r.doc_id: r.licenses for r in found} == {i: [name] if name else [] for i, _, name in rows}


def test_main_text_of_a_page(spark):
    # A made-up page with unclosed tags and everything that should go.
    page = """<html><head><title>x</title></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">Cookies</div>
      <div class="post-12 content"><h1>Title &amp; more</h1><p>First <b>bold</b> para<br>graph.<p>Second&nbsp;one<div class="ad-box">Buy</div>
      <form><p>mail</p></form><section id="comments"><p>a reader's comment</p></section></div><footer>end</footer>"""
    rows = spark.createDataFrame([(1, "http://a.example/1", page), (2, None, None), (3, "no host", "")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in pages.extract_text(rows, pages.host_paths(rows)).collect()}
    assert found == {1: "Title & more\nFirst bold para graph.\nSecond one", 2: "", 3: ""}


@pytest.mark.parametrize("run", [
    lambda d: contamination.find_contamination(d, d.selectExpr("doc_id item_id", "text")), repeats.remove_repeats, copies.mark_copies,
    near.near_duplicates, lambda d: fluency.score_texts(d.withColumn("learn", F.lit(True))),
    lambda d: language.identify_language(d, language.learn_profiles(d.withColumn("lang", F.lit("en")))),
    lambda d: licenses.find_licenses(d, d.selectExpr("text license", "text notice")),
    lambda d: pages.extract_text(d.selectExpr("doc_id", "text url", "text html"), pages.host_paths(d.selectExpr("text url", "text html")))])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], "doc_id long, text string")).count() == 0
