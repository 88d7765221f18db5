"""Text operators against brute force on small made-up texts, with null, empty, very long and repeated ones."""

import hashlib
import os
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from touchline.llm import decontamination, repeated_passages
from touchline.llm.decontamination import contained_items
from touchline.llm.pieces import encode_decode
from touchline.llm.repeated_passages import remove_repeated
from touchline.llm.similar_texts import fewest_matches, similar_texts
from touchline.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, class_id string, id long, links int"
WORDS = ["the", "of", "Öl", "été", "x1", "don't", "end.", "日本", "a", "tion", "(so)", "😀"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    made = lambda n: " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(n))
    passage, phrase = made(50), made(20)
    texts = [None, "", " \n\t ", "one", "one", "four words are here", "of " * 90, "a b c " * 40, made(30_000), "  two  spaces\r\n\x1c ▁mark <|endoftext|> 's"]
    texts += [f"{made(rng.randint(0, 60))} {passage}\t{made(40)}" for _ in range(5)] + [f"{made(40)} {phrase} {made(40)}" for _ in range(300)]
    for _ in range(6):
        words = made(150).split()
        texts += [" ".join(words), " ".join(words).upper(), " ".join([*words[:-2], "changed", "end"]), " ".join(words[:70])]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows], SCHEMA)


def tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def shingles(text):
    words = re.findall(r"[^\x00-/:-@\[-`{-\x7f]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_token_counts_equal_the_tokenizers(docs, rows):
    content = tokenizer_path("byte_bpe_50k.json").read_text()
    tokenizer = Tokenizer.from_str(content)
    want = {i: (len((t or "").encode()), n := len(tokenizer.encode(t or "", add_special_tokens=False).ids), n > 1024) for i, t in rows}
    assert {r[0]: tuple(r[1:]) for r in count_tokens(docs, content).collect()} == want


def test_pieces_equal_the_models_and_decode_to_the_text(docs, rows):
    model = tokenizer_path("piece_bpe_32k.model").read_bytes()
    own = SentencePieceProcessor(model_proto=model)
    got = {r["doc_id"]: r for r in encode_decode(docs, model).collect()}
    for i, text in rows:
        assert got[i]["piece_ids"] == own.encode(text or "")
        assert got[i]["decoded"] == (text or "").replace("▁", " ")
        assert got[i]["lossless"] == ("▁" not in (text or ""))


def test_unigram_pieces_have_the_best_score():
    from sentencepiece import sentencepiece_model_pb2

    from touchline.llm.pieces import Pieces

    spec = sentencepiece_model_pb2.ModelProto.FromString(tokenizer_path("piece_bpe_32k.model").read_bytes())
    spec.trainer_spec.model_type = spec.trainer_spec.UNIGRAM
    for piece in spec.pieces:
        piece.score = max(piece.score, -40_000)  # runs of spaces have a placeholder, which no unigram model has
    model = spec.SerializeToString()
    texts = ["the nation of unbelievable things", "thththe ononon", "é日 x  y"]
    assert [x.tolist() for x in Pieces(model).encode(texts)] == SentencePieceProcessor(model_proto=model).encode(texts)


def test_every_repeated_window_goes(docs, rows):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    times = Counter(tuple(w[k : k + 35]) for w in split.values() for k in range(len(w) - 34))
    got = {r["doc_id"]: r for r in remove_repeated(docs).collect()}
    assert sum(r["n_removed"] for r in got.values()) > 300
    for i, words in split.items():
        gone = {j for k in range(len(words) - 34) if times[tuple(words[k : k + 35])] > 1 for j in range(k, k + 35)}
        left = " ".join(w for j, w in enumerate(words) if j not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), len(gone))
        assert hashlib.sha256(got[i]["text"].encode()).digest() == hashlib.sha256(left.encode()).digest()


def test_a_passage_in_very_many_texts_makes_no_large_group(spark, monkeypatch):
    passage, largest = " ".join(f"p{i}" for i in range(40)), []
    docs = spark.createDataFrame([(i, " ".join([*(f"a{i}x{k}" for k in range(30)), passage, *(f"b{i}x{k}" for k in range(30))])) for i in range(600)], "doc_id long, text string")

    def measured(shards, window, match=repeated_passages._repeated_windows):
        largest.append(shards.groupBy("shard").count().agg({"count": "max"}).first()[0] or 0)
        return match(shards, window)

    monkeypatch.setattr(repeated_passages, "_repeated_windows", measured)
    assert {(r["n_words"], r["n_removed"]) for r in remove_repeated(docs).collect()} == {(100, 40)}
    assert largest[0] <= repeated_passages.HEAVY


def test_similar_texts_equal_all_pairs(docs, rows):
    sets = {i: shingles(t) for i, t in rows}
    first, links = {i: i for i in sets}, Counter()
    similar = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b)
    pairs = [(i, j) for i in sets for j in sets if i < j and similar(sets[i], sets[j])]
    for i, j in pairs:
        links.update((i, j))
        low, high = sorted((first[i], first[j]))
        first = {k: low if v == high else v for k, v in first.items()}
    assert pairs
    assert {r[0]: (r[1], r[2]) for r in similar_texts(docs).collect()} == {i: (first[i], links[i]) for i in sets}


def test_a_large_group_of_near_copies_is_compared_in_blocks(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(i, f"{text} own{i}") for i in range(1100)], "doc_id long, text string")
    assert {(r["class_id"], r["links"]) for r in similar_texts(docs).collect()} == {(0, 1099)}


def test_pairs_stay_while_the_threshold_is_likely_enough():
    least = fewest_matches(0.8)
    assert least == sorted(least) and least[0] < 0.5 * 16 and least[-1] > 0.5 * 96


def test_items_are_found_in_long_documents(spark, docs, rows):
    text = dict(rows)
    long = text[8].split()
    items = [(1, " ".join(long[20_000:20_030])), (2, " ".join(long[7:300])), (3, "not anywhere in these texts at all"), (4, "too few"), (5, None),
             (6, " ".join([*long[100:140], "other", "words"])), (7, " ".join([*long[100:110], *"these five words differ entirely and more".split()]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {}
    for i, t in rows:
        held = [k for k, item in items if len((item or "").split()) > 4 and len(shingles(item) & shingles(t)) >= 0.8 * len(shingles(item))]
        want |= {i: held} if held else {}
    assert want == {8: [1, 2, 6]}
    assert {r["doc_id"]: r["item_ids"] for r in contained_items(docs, benchmark).collect()} == want


def test_short_items_are_found_at_every_place(spark):
    made = lambda name, n: [f"{name}x{k}" for k in range(n)]
    items = {i: made(f"item{i}", 5 + i % 4) for i in range(400)}
    docs = spark.createDataFrame([(i, " ".join([*made(f"a{i}", i % 97), *item, *made(f"b{i}", 100)])) for i, item in items.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    assert {r["doc_id"]: r["item_ids"] for r in contained_items(docs, benchmark).collect()} == {i: [i] for i in items}


def test_items_of_fewer_than_five_words(spark):
    texts = ["Paris", None, "", "in Paris, France", "what is two", "Is two what", "one two three four", "paris?", "...", "zebra"]
    rows = [(0, "They met in PARIS - France."), (1, "three four"), (2, None), (3, "what is"), (4, "two"), (5, ""), (6, "so what is two? is two what"),
            (7, "parisfrance"), (8, "x " * 70_000 + "one two three four paris")]
    words = lambda t: "".join(c if c.isalnum() else " " for c in (t or "").lower()).split()
    holds = lambda text, item: bool(item) and any(text[i : i + len(item)] == item for i in range(len(text)))
    want = {d: found for d, text in rows if (found := [i for i, item in enumerate(texts) if holds(words(text), words(item))])}
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    got = contained_items(docs, benchmark).collect()
    assert {r["doc_id"]: r["item_ids"] for r in got} == want and len(want) == 3
    assert {r["containment"] for r in got} == {1.0}


def test_a_pass_holds_a_bounded_part_of_the_benchmark(spark, monkeypatch):
    texts, sizes = [" ".join(f"t{i}x{k}" for k in range(20)) for i in range(30)], []
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, texts[0 if i >= 30 else i]) for i in range(130)], "item_id long, text string")

    def measured(docs, part, least, search=decontamination._pass):
        sizes.append(part.selectExpr("sum(octet_length(text))").first()[0])
        return search(docs, part, least)

    monkeypatch.setattr(decontamination, "TOGETHER", 2000)
    monkeypatch.setattr(decontamination, "_pass", measured)
    want = {i: [i] for i in range(1, 30)} | {0: [0, *range(30, 130)]}
    assert {r["doc_id"]: r["item_ids"] for r in contained_items(docs, benchmark).collect()} == want
    assert len(sizes) > 1 and max(sizes) <= 2000


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert similar_texts(none).count() == remove_repeated(none).count() == contained_items(none, none.selectExpr("doc_id as item_id", "text")).count() == 0
    assert encode_decode(none, tokenizer_path("piece_bpe_32k.model").read_bytes()).collect() == []
    assert count_tokens(none, tokenizer_path("byte_bpe_50k.json").read_text()).collect() == []
