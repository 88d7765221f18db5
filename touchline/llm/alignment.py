"""Which tokens of two tokenizers cover the same bytes of a text.

Where tokens of both tokenizers end at one byte, a group ends.  Long documents
are cut into byte ranges that different tasks align.  A range knows all tokens
that end in it, but neither where its first group started nor where its last
one ends.  It therefore gives a ``Fragment``: an open start, closed groups and
an open end.  Joining two neighbouring fragments closes the group between
them; since joining is associative, the fragments of a document are joined in
a tree, a few neighbours in each task.

Both tokenizers start a new token at a single space between two other
characters.  Words are therefore aligned once and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache, reduce
from itertools import accumulate
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from touchline.llm.shared import slices, stored

#: A character that no tokenizer takes for white space or leaves out.
SOLID = "[^\\s\\x00-\\x20\\x7f-\\xa0\\u1680\\u180e\\u2000-\\u206f\\u3000\\ufeff]"
CUT = re.compile(f"(?<={SOLID}) (?={SOLID})")
#: The first or last word of a text may start or end otherwise, so that no other may stand beside it.
BESIDE_OTHERS = re.compile(f"{SOLID}(.*{SOLID})?", re.DOTALL)
#: Bytes of a document that a task aligns at once.  A range does not end inside a word that is longer than a quarter of it.
RANGE = 1 << 16
#: Neighbouring fragments that a task joins.
JOINED = 16
#: Distinct words that a worker remembers; those of the time before are kept until as many new ones are known.
MEMORY = 40_000
#: Bytes of new words that are encoded together.
TOGETHER = 100_000
#: Pairs of ids whose counts every task gets.  All others are joined by shuffle.
FREQUENT = 500_000

ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"
FRAGMENT = "row long, doc_id long, part long, same boolean, closed boolean, start_a array<int>, start_b array<int>, end_a array<int>, end_b array<int>, " + ALIGNED.split(", ", 2)[2]


def _none() -> np.ndarray:
    return np.empty(0, "int64")


@dataclass
class Fragment:
    """A part of an alignment; one without a common end (not ``closed``) has all its tokens in ``start``."""

    start_a: list[int] = field(default_factory=list)
    start_b: list[int] = field(default_factory=list)
    closed: bool = True
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: str = ""
    pairs: np.ndarray = field(default_factory=_none)
    times: np.ndarray = field(default_factory=_none)
    end_a: list[int] = field(default_factory=list)
    end_b: list[int] = field(default_factory=list)
    same: bool = True


def _summed(pairs: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs and how often each occurs altogether."""
    distinct, which = np.unique(np.concatenate(pairs), return_inverse=True)
    return distinct, np.bincount(which, np.concatenate(times), len(distinct)).astype("int64")


class Aligner:
    def __init__(self, tokenizer_json: str, model: bytes):
        self.a = Tokenizer.from_str(tokenizer_json)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        # Byte-level vocabularies write bytes that are no printable Latin-1 character as characters from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        added = {i: t.content.encode() for i, t in self.a.get_added_tokens_decoder().items()}
        self.bytes_a = [added.get(i) or bytes(map(byte.__getitem__, self.a.id_to_token(i))) for i in range(self.a.get_vocab_size())]
        pieces = sentencepiece_model_pb2.ModelProto.FromString(model).pieces
        self.bytes_b = [bytes([int(p.piece[1:-1], 16)]) if p.type == p.BYTE else p.piece.replace("▁", " ").encode() for p in pieces]
        self.size_a, self.size_b = (np.fromiter(map(len, t), "int64", len(t)) for t in (self.bytes_a, self.bytes_b))
        self.known: dict[str, tuple | None] = {}
        self.before: dict[str, tuple | None] = {}

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of both tokenizers for a space and ``text``; None if they don't spell exactly that."""
        a, b = self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text)
        raw = b" " + text.encode()
        if b"".join(map(self.bytes_a.__getitem__, a)) != raw or b"".join(map(self.bytes_b.__getitem__, b)) != raw:
            return None
        return np.array(a, "int64"), np.array(b, "int64")

    def described(self, a: np.ndarray, b: np.ndarray, word_ends: np.ndarray) -> Iterator[tuple]:
        """For each word: its tokens, groups, groups as text, and links as bytes."""
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        common = np.intersect1d(end_a, end_b, assume_unique=True)
        closing = np.isin(common, word_ends, assume_unique=True)
        if closing.sum() != len(word_ends):
            raise ValueError("a token goes on after the space between two words")
        group = np.concatenate([np.searchsorted(common, end_a), np.searchsorted(common, end_b)])
        second = np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((second, group))
        after = np.where(np.diff(group[order], append=-1) != 0, np.where(closing[group[order]], 3, 2), np.diff(second[order], append=0))
        groups = "".join(map(add, map(str, np.concatenate([a, b])[order].tolist()), map(",|;\n".__getitem__, after.tolist()))).split("\n")
        # Between two neighbouring ends, of whichever tokenizer, lies the overlap of exactly one pair.
        ends = np.union1d(end_a, end_b)
        links = a[np.searchsorted(end_a, ends)] * len(self.bytes_b) + b[np.searchsorted(end_b, ends)]
        n_a, n_b, n_groups, n_links = (np.searchsorted(e, word_ends) + 1 for e in (end_a, end_b, common, ends))
        linked = [links[i:j].tobytes() for i, j in zip([0, *n_links.tolist()], n_links.tolist())]
        return zip(*(np.diff(n, prepend=0).tolist() for n in (n_a, n_b, n_groups)), groups, linked)

    def learn(self, words: list[str]) -> None:
        ids = self.tokens(" ".join(words))
        if ids is None and len(words) > 1:
            self.learn(words[: len(words) // 2])
            self.learn(words[len(words) // 2 :])
        elif ids is None:
            self.known[words[0]] = None
        else:
            ends = np.cumsum(np.fromiter((1 + len(w.encode()) for w in words), "int64", len(words)))
            self.known.update(zip(words, self.described(*ids, ends)))

    def remember(self, words: set[str]) -> None:
        """Align the words that are not known yet."""
        if len(self.known) > MEMORY:
            self.before, self.known = self.known, {}
        new = words - self.known.keys()
        again = new & self.before.keys()
        self.known.update((w, self.before[w]) for w in again)
        alone = {w for w in new - again if not BESIDE_OTHERS.fullmatch(w)}
        for word in alone:
            self.learn([word])
        new = sorted(new - again - alone)
        size = [s // TOGETHER for s in accumulate(map(len, new))]
        for part in sorted(set(size)):
            self.learn(new[np.searchsorted(size, part) : np.searchsorted(size, part, "right")])

    def whole(self, words: list[str]) -> Fragment:
        """The alignment of remembered words."""
        found = list(map(self.known.__getitem__, words))
        if None in found:
            return Fragment(same=False)
        if not found:
            return Fragment()
        n_a, n_b, n_groups, groups, links = zip(*found)
        pairs, times = np.unique(np.frombuffer(b"".join(links), "int64"), return_counts=True)
        return Fragment(n_a=sum(n_a), n_b=sum(n_b), n_groups=sum(n_groups), groups=";".join(groups), pairs=pairs, times=times)

    def cut(self, word: str, after: int, upto: int) -> Fragment:
        """What tokens of a word end between two of its bytes, of which its space is the first."""
        ids = self.tokens(word)
        if ids is None:
            return Fragment(same=False)
        ends = np.cumsum(self.size_a[ids[0]]), np.cumsum(self.size_b[ids[1]])
        common = np.intersect1d(*ends)
        common = common[(common > after) & (common <= upto)]
        between = lambda low, high: [i[(e > low) & (e <= high)].tolist() for i, e in zip(ids, ends)]
        if not len(common):
            start = between(after, upto)
            return Fragment(*start, False, *map(len, start))
        parts = [Fragment(*between(low, high), False) for low, high in zip(common[:-1], common[1:])]
        closed = [self.joined(self.joined(Fragment(), p), Fragment()) for p in parts]
        inner = reduce(self.joined, closed, Fragment())
        start, end = between(after, common[0]), between(common[-1], upto)
        n_a, n_b = map(len, between(after, upto))
        return replace(inner, start_a=start[0], start_b=start[1], end_a=end[0], end_b=end[1], n_a=n_a, n_b=n_b)

    def joined(self, x: Fragment, y: Fragment) -> Fragment:
        """Two neighbouring fragments as one; ``Fragment()`` beside one closes it there."""
        both = {"n_a": x.n_a + y.n_a, "n_b": x.n_b + y.n_b, "same": x.same and y.same}
        if not both["same"]:
            return Fragment(same=False)
        if not y.closed and not x.closed:
            return replace(x, start_a=[*x.start_a, *y.start_a], start_b=[*x.start_b, *y.start_b], **both)
        if not y.closed:
            return replace(x, end_a=[*x.end_a, *y.start_a], end_b=[*x.end_b, *y.start_b], **both)
        if not x.closed:
            return replace(y, start_a=[*x.start_a, *y.start_a], start_b=[*x.start_b, *y.start_b], **both)
        a, b = np.array([*x.end_a, *y.start_a], "int64"), np.array([*x.end_b, *y.start_b], "int64")
        n_groups, groups, pairs, times = x.n_groups + y.n_groups, [x.groups, y.groups], [x.pairs, y.pairs], [x.times, y.times]
        if len(a):
            (_, _, _, group, links), = self.described(a, b, np.array([self.size_a[a].sum()]))
            n_groups += 1
            groups.insert(1, group)
            pairs.append(np.frombuffer(links, "int64"))
            times.append(np.ones(len(pairs[-1])))
        pairs, times = _summed(pairs, times)
        return Fragment(x.start_a, x.start_b, True, n_groups=n_groups, groups=";".join(filter(None, groups)), pairs=pairs, times=times, end_a=y.end_a, end_b=y.end_b, **both)


@lru_cache(maxsize=2)
def aligner_of(tokenizer_json: str, model: bytes) -> Aligner:
    """One for each worker and pair of tokenizers."""
    return Aligner(tokenizer_json, model)


def byte_ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """The words of each range of ``size`` bytes of a space and ``text``, and where the range starts and ends in them."""
    words = CUT.split(text)
    sizes = np.fromiter((1 + len(w.encode()) for w in words), "int64", len(words))
    ends = np.cumsum(sizes)
    edges = np.arange(size, ends[-1], size)
    holding = np.searchsorted(ends, edges)
    edges = np.unique(np.where(sizes[holding] > size // 4, ends[holding], edges))
    bounds = [0, *edges[edges < ends[-1]].tolist(), int(ends[-1])]
    for low, high in zip(bounds[:-1], bounds[1:]):
        first, last = np.searchsorted(ends, low, "right"), np.searchsorted(ends, high)
        before = int(ends[first] - sizes[first])
        yield " ".join(words[first : last + 1]), low - before, high - before


def align_tokens(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """``row, doc_id, n_a, n_b, n_groups, groups, pairs, times`` for every row of ``docs`` (``doc_id, text``), stored.

    Tokenizer a (byte-level BPE, the content of a ``tokenizers`` file) gets a space and the text, tokenizer b (the content
    of a SentencePiece model) the text, before which it puts that space itself.  ``groups`` lists the ids of a and b in
    each group: ``a1,a2|b1;a3|b2,b3``.  ``pairs`` are the pairs of tokens that share bytes, as a times b's vocabulary plus
    b, ``times`` how often each occurs in the text.  Texts that are null or empty, or that the tokens of a or b don't
    spell exactly, have none of all this.  ``row`` numbers the rows, so repeated ids stay apart.  Other columns are ignored.
    """
    size, together = RANGE, JOINED
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    long = F.coalesce(F.octet_length("text") > size, F.lit(False))

    def short_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(tokenizer_json, model)
        for batch in batches:
            for part in slices(batch, "text"):
                words = [CUT.split(t) if t else [] for t in part.column("text").to_pylist()]
                aligner.remember(set().union(*words))
                got = [aligner.whole(w) for w in words]
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("doc_id"), *(pa.array([getattr(f, c) for f in got], t) for c, t in (
                    ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))))],
                    ["row", "doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, doc_id, text in batch.itertuples(index=False):
                for i, (words, after, upto) in enumerate(byte_ranges(text, size)):
                    yield pd.DataFrame({"row": [row], "doc_id": [doc_id], "part": [i], "text": [words], "after": [after], "upto": [upto]})

    def as_row(row: int, doc_id: int | None, part: int, f: Fragment) -> pd.DataFrame:
        return pd.DataFrame({"row": [row], "doc_id": pd.array([doc_id], "Int64"), "part": [part], **{k: [v] for k, v in vars(f).items()}})

    def fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = aligner_of(tokenizer_json, model)
        for batch in batches:
            for row, doc_id, part, text, after, upto in batch.itertuples(index=False):
                words = CUT.split(text)
                found = []
                if after:
                    found.append(aligner.cut(words[0], after, len(words[0].encode()) + 1))
                    words = words[1:]
                rest = len(text.encode()) + 1 - upto
                last = words.pop() if rest else None
                aligner.remember(set(words))
                found.append(aligner.whole(words))
                if rest:
                    found.append(aligner.cut(last, 0, len(last.encode()) + 1 - rest))
                yield as_row(row, None if pd.isna(doc_id) else doc_id, part, reduce(aligner.joined, found))

    def neighbours(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        parts = [Fragment(**{k: v for k, v in r.items() if k not in ("row", "doc_id", "part", "level")}) for r in group.to_dict("records")]
        doc_id = group["doc_id"].iloc[0]
        return as_row(group["row"].iloc[0], None if pd.isna(doc_id) else doc_id, group["part"].iloc[0] // together, reduce(aligner_of(tokenizer_json, model).joined, parts))

    def closed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = aligner_of(tokenizer_json, model)
        for batch in batches:
            for r in batch.to_dict("records"):
                f = Fragment(**{k: v for k, v in r.items() if k not in ("row", "doc_id", "part")})
                yield as_row(r["row"], None if pd.isna(r["doc_id"]) else r["doc_id"], 0, aligner.joined(aligner.joined(Fragment(), f), Fragment()))

    cut = rows.where(long).mapInPandas(ranges, "row long, doc_id long, part long, text string, after long, upto long").repartition("row", "part")
    found = stored(cut.mapInPandas(fragments, FRAGMENT), "fragments")
    most = found.agg(F.max("part")).first()[0] or 0
    while most:
        found = stored(found.groupBy("row", F.floor(F.col("part") / together)).applyInPandas(neighbours, FRAGMENT), "fragments")
        most //= together
    names = [c.split()[0] for c in ALIGNED.split(", ")]
    whole = found.mapInPandas(closed, FRAGMENT).select(names)
    return stored(rows.where(~long).mapInArrow(short_texts, ALIGNED).unionByName(whole), "aligned")


def link_sums(aligned: DataFrame, second_size: int) -> DataFrame:
    """``row, n_links, n_best, count_sum`` for every row of ``aligned`` that has links.

    The count of a pair is how many rows hold it.  ``count_sum`` adds up the counts of all links of a row, ``n_best``
    counts those with the highest count that any pair with the same first token has.  ``second_size`` is the size of the second vocabulary.
    """
    counted = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    counted = stored(counted.withColumn("first", F.floor(F.col("pair") / second_size)), "pairs")
    highest = counted.groupBy("first").agg(F.max("n").alias("most"))
    pairs = stored(counted.join(highest, "first").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pair-counts")
    frequent = F.broadcast(pairs.orderBy(F.desc("n"), "pair").limit(FREQUENT))
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("row", F.col("l.pairs").alias("pair"), F.col("l.times").cast("long").alias("times"))

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))

    both = summed(links.join(frequent, "pair")).unionByName(summed(links.join(frequent, "pair", "left_anti").join(pairs, "pair")))
    return both.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")))
