"""Pseudonyms, page addresses, vectors and the learned models on small made-up rows."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from touchline.llm import language, vector_search
from touchline.llm.language import fit_characters, identify_languages
from touchline.llm.pseudonyms import permuted, permuted_pair, pseudonymize
from touchline.llm.queries import pseudonym_key
from touchline.llm.quality import fit_quality, quality_score
from touchline.llm.url_filter import canonical, judge_urls
from touchline.llm.vector_search import quantized, top_k


def luhn(number):
    digits = [int(c) for c in number[::-1] if c.isdigit()]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


# All personal data and secrets here are made up for the test.
PRIVATE = {
    "ann.b7@mail.example.com": r"[a-z]{3}\.[a-z]\d@[a-z]{4}\.[a-z]{7}\.com",
    "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "97.51.17.173": r"\d{1,3}(\.\d{1,3}){3}",
    "4111-1111-1111-1111": r"\d{4}(-\d{4}){3}",
    "DE89370400440532013000": r"DE\d{20}",
    "1987-03-05": r"19\d\d-[01]\d-[0-3]\d",
    "31.12.2024": r"[0-3]\d\.[01]\d\.20\d\d",
    "123-45-6789": r"\d{3}-\d{2}-\d{4}",
    'token = "04dbebab91ab85687d33"': r'token = "[0-9a-z]{20}"',
    "1987-03-05T10:00": r"19\d\d-[01]\d-[0-3]\dT10:00",
    "3/5/1987": r"1?\d/[1-3]?\d/19\d\d",
    "5.3.1987": r"[1-3]?\d\.1?\d\.19\d\d",
}
PUBLIC = ["4111111111111112", "999.1.1.1", "2023-02-30", "666-12-1234", "DE88370400440532013000", "12 words", None, ""]


def test_private_values_get_pseudonyms_of_their_format(spark):
    rows = [(i, f"Ä {v}, and {v}") for i, v in enumerate(PRIVATE)] + [(i, v) for i, v in enumerate(PUBLIC, 100)] + [(200, "x" * 200_000 + " a@b.co")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in pseudonymize(docs, "key").collect()}
    for i, (value, form) in enumerate(PRIVATE.items()):
        first, second = re.fullmatch("Ä (.*), and (.*)", got[i]).groups()
        assert first == second != value and re.fullmatch(form, first), (value, first)
    assert luhn(re.search(r"[\d-]{19}", got[3])[0])
    assert [got[i] for i in range(100, 100 + len(PUBLIC))] == PUBLIC
    assert len(got[200]) == 200_007 and not got[200].endswith("a@b.co")
    assert got != {r["doc_id"]: r["text"] for r in pseudonymize(docs, "other").collect()}


def test_spellings_of_one_value_stay_linked(spark):
    # Made-up numbers and addresses.
    same = [["+49 30 1234567", "+49301234567", "+49-30-123-4567", "+49 (0)30 1234567"], ["+1 212 555 0199", "+12125550199", "(212) 555-0199", "212.555.0199"],
            ["+353 20 912 3456", "+353209123456"], ["Ann.Lee@Mail.example.com", "ann.lee@mail.example.com", "ANN.LEE@MAIL.EXAMPLE.com"]]
    rows = [(i, v) for i, group in enumerate(same) for v in group]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("before", F.col("text"))
    shape = lambda t: "".join("0" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c for c in t)
    got = defaultdict(set)
    for r in pseudonymize(docs, "key").collect():
        old, new = r["before"], r["text"]
        assert new != old and shape(new) == shape(old)
        got[r["doc_id"]].add(new.lower() if "@" in new else re.sub(r"^\+(49|353|1)|\(0\)|\D", "", new))
    assert [len(got[i]) for i in range(len(same))] == [1] * len(same), got


def test_a_session_without_a_key_draws_its_own(spark):
    spark.conf.unset("spark.touchline.pseudonymKey")
    key = pseudonym_key(spark)
    assert len(key) == 64 and pseudonym_key(spark) == key
    spark.conf.set("spark.touchline.pseudonymKey", "made up for the test")
    assert pseudonym_key(spark) == "made up for the test"
    spark.conf.unset("spark.touchline.pseudonymKey")


def test_pseudonyms_are_permutations(spark):
    ids = spark.range(1000)
    assert ids.select(permuted(F.format_string("%03d", "id"), "key", "t")).distinct().count() == 1000
    pairs = ids.select(permuted_pair(F.floor(F.col("id") / 25), F.col("id") % 25, F.lit(40), F.lit(25), "key", "t").alias("p")).select("p.*").distinct()
    assert pairs.where("left between 0 and 39 and right between 0 and 24").count() == 1000


def test_addresses_are_judged_by_the_longest_rule_then_the_list(spark):
    urls = {"http://A.net/x": ("a.net", "/x", "net/", "block"), "https://m.example.net/en/1#t": ("m.example.net", "/en/1", "example.net/en/", "allow"),
            "http://a.net": ("a.net", "", None, "allow"), "https://www.bad.org/p/?utm_source=a#x": ("www.bad.org", "/p/", None, "block"),
            "http://good.org/?u=://bad.org/p": ("good.org", "/", None, "allow"), "no address": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)) * 2, "page_id long, url string").withColumn("key", F.lit(1))
    listed = spark.createDataFrame([("http://bad.org/p",), ("http://bad.org/p",), (None,)], "url string")
    got = judge_urls(pages, [("block", "net/"), ("allow", "example.net/en/")], listed).collect()
    assert len(got) == 2 * len(urls)
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got} == dict(enumerate(urls.values()))


def test_every_listed_address_passes_the_filter(spark):
    pages = spark.range(5000).select(F.col("id").alias("page_id"), F.format_string("https://h%d.org/%d", F.col("id") % 7, "id").alias("url"))
    got = judge_urls(pages, [], pages.where("page_id % 3 = 0"))
    assert got.where("listed <> (page_id % 3 = 0)").count() == 0
    assert pages.select(canonical(F.col("url"))).distinct().count() == 5000


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_nearest_vectors_equal_all_scores(spark, scale):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, scale) for _ in range(40)]) for i in range(2200)] + [(i, [scale] * 40) for i in range(3000, 3030)]
    odd = [(9000, None), (9001, [None] + [1.0] * 39), (9002, [float("nan")] * 40), (9003, [float("inf")] * 40)]
    vectors = quantized(spark.createDataFrame(rows + odd, "vec_id long, v array<double>"), "vec_id", "v")
    whole = {i: [int(x * 64 // 1) for x in v] for i, v in rows}
    got = {}
    for r in top_k(vectors.where("vec_id % 500 = 0"), vectors, 20).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    assert got == {q: sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)[:20] for q in whole if q % 500 == 0}


def test_nearest_vectors_over_many_batches(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 40)
    rng = random.Random(4)
    whole = {i: [rng.randint(-9, 9) for _ in range(rng.choice([0, 5, 33, 40]))] for i in range(1500)}
    vectors = spark.createDataFrame(list(whole.items()), "vec_id long, vector array<long>").withColumn("lane", F.lit("x"))
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    try:
        got = {}
        for r in top_k(vectors.where("vec_id % 10 = 0"), vectors, 7).orderBy("query_id", "rank").collect():
            got.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert got == {q: sorted((-sum(a * b for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q)[:7] for q in whole if q % 10 == 0}


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "vec_id long, v array<double>")
    assert sorted(tuple(r) for r in top_k(quantized(few, "vec_id", "v"), quantized(few, "vec_id", "v")).collect()) == [(1, 1, 2, 8192), (2, 1, 1, 8192)]
    none = quantized(few, "vec_id", "v").where("vec_id < 0")
    assert top_k(none, none).count() == 0


def test_quality_is_learned_from_some_bad_passages(spark):
    rng = random.Random(2)
    good = lambda n: " ".join(rng.choice(["some", "plain", "words", "and", "others,", "here."]) + rng.choice(["", "s"]) for _ in range(n))
    bad = lambda n: " ".join(rng.choice(["BUY", "NOW!!", "$$$", "FREE"]) for _ in range(n))
    rows = [(i, good(200) + (" " + bad(70) + " " + good(100) if i % 3 == 0 else ""), int(i % 3 != 0)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(1000, None, None), (1001, "", None)], "doc_id long, text string, quality int")
    model = fit_quality(docs.drop("quality"), docs.where("doc_id < 300").select("doc_id", "quality"))
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality_score("text", model)).collect()}
    assert sum((scores[i] >= 0.5) == (i % 3 != 0) for i in range(300, 400)) >= 95
    assert 0 <= scores[1000] == scores[1001] <= 1
    assert fit_quality(docs.limit(0).drop("quality"), docs.limit(0)).p


def test_a_rare_language_is_known(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_LABELLED", 20)
    docs = spark.createDataFrame([(i, "some words", "fi" if i == 700 else "en") for i in range(2000)], "doc_id long, text string, lang string")
    assert fit_characters(docs).languages == ["en", "fi"]


def test_languages_from_text_markup_and_host(spark):
    words = {"en": ["the", "with", "house", "and"], "fr": ["le", "avec", "maison", "été"], "de": ["der", "mit", "häuser", "und"]}
    rng = random.Random(3)
    text = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    docs = spark.createDataFrame([(i, text(lang, 50), lang) for i, lang in enumerate(list(words) * 20)] + [(99, None, "en"), (98, "x", None)], "doc_id long, text string, lang string")
    pages = [(i, f"https://{lang}.example.org/{i}", f'<html lang="{lang}"><p>{text(lang, 20)}</p>') for i, lang in enumerate(list(words) * 20)]
    odd = [(100, "https://fr.example.org/", ""), (101, None, '<html lang="de">?'), (102, None, None), (102, None, None)]
    got = identify_languages(spark.createDataFrame(pages + odd, "page_id long, url string, html string"), fit_characters(docs)).collect()
    lang = {r["page_id"]: r["lang"] for r in got}
    assert len(got) == 64 and all(lang[i] == x for i, x in enumerate(list(words) * 20))
    assert (lang[100], lang[101]) == ("fr", "de") and lang[102] in words
