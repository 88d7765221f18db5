"""Aligned tokens against a plain comparison of whole encoded texts that the test makes up."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from touchline.llm import alignment
from touchline.llm.alignment import align_tokens, link_sums


def plain(text, a, b):
    """Groups and links of one text, byte by byte."""
    if not text:
        return "", []
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    raw_a = [bytes(BYTE[c] for c in a.id_to_token(i)) for i in ids_a]
    raw_b = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
        return "", []
    owner_a, owner_b = ([i for i, t in enumerate(raw) for _ in t] for raw in (raw_a, raw_b))
    links = sorted(set(zip(owner_a, owner_b)))
    groups, i, j = [], 0, 0
    for x in range(len(owner_a)):
        if x + 1 == len(owner_a) or owner_a[x] != owner_a[x + 1] and owner_b[x] != owner_b[x + 1]:
            groups.append(",".join(map(str, ids_a[i : owner_a[x] + 1])) + "|" + ",".join(map(str, ids_b[j : owner_b[x] + 1])))
            i, j = owner_a[x] + 1, owner_b[x] + 1
    return ";".join(groups), [(ids_a[p], ids_b[q]) for p, q in links]


BYTE = {}
_free = 256
for _b in range(256):
    if 0x21 <= _b < 0x7F or 0xA1 <= _b < 0x100 and _b != 0xAD:
        BYTE[chr(_b)] = _b
    else:
        BYTE[chr(_free)], _free = _b, _free + 1


@pytest.mark.parametrize("size, frequent, memory", [(1 << 16, 500_000, 200_000), (100, 20, 10)])
def test_alignment_equals_whole_texts(spark, monkeypatch, size, frequent, memory):
    monkeypatch.setattr(alignment, "RANGE", size)
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    monkeypatch.setattr(alignment, "JOINED", 3)
    rng = random.Random(6)
    words = ["the", "Öl", "été's", "x1", "don't", "end.", "日本", "unbelievable", "(so)", "😀", "<|endoftext|>", "<s>", "counterintuitively", "\n", " ", "　", "a\tb", "'s", "12345.678"]
    texts = [None, "", " ", "x", "▁mark", "a ▁ b", "two  spaces", "e" * 3000, "日本語" * 700, "a b ́c"] + [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(40)]
    docs = spark.createDataFrame([(i % 45, t, "x", 1) for i, t in enumerate(texts)] + [(None, "the end.", "x", 1)], "doc_id long, text string, groups string, row int")
    folder = Path(os.environ["TOKENIZER_DIR"])
    content, model = (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes()
    a, b = Tokenizer.from_str(content), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    want = [(i % 45, *plain(t, a, b)) for i, t in enumerate(texts)] + [(None, *plain("the end.", a, b))]
    count = Counter(p for _, _, links in want for p in set(links))
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    want = Counter((i, g, len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links)) for i, g, links in want)
    aligned = align_tokens(docs, content, model)
    got = aligned.join(link_sums(aligned, b.vocab_size()), "row", "left").fillna(0, ["n_links", "n_best", "count_sum"]).collect()
    assert Counter((r["doc_id"], r["groups"], r["n_links"], r["n_best"], r["count_sum"]) for r in got) == want
    for r in got:
        sides = [g.split("|") for g in r["groups"].split(";") if g]
        assert (r["n_groups"], r["n_a"], r["n_b"]) == (len(sides), *(sum(s[k].count(",") + 1 for s in sides) for k in (0, 1)))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = Path(os.environ["TOKENIZER_DIR"])
    aligned = align_tokens(docs, (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes())
    assert aligned.join(link_sums(aligned, 32_000), "row", "left").collect() == []
