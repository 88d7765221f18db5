"""SentencePiece encoding and decoding by Viterbi over shared prefixes.

Texts are normalized, spaces become marks, and every mark starts a new
word.  The distinct words of a batch are sorted, which lays them out as a
depth-first walk through their trie: the forward scores of a word are valid
up to the prefix it shares with the word before, so only the rest is scored.
An automaton over the vocabulary names the pieces that end at each character.

A unigram model takes the path with the greatest sum of piece scores.  A BPE
model's path is the one in which no two neighbours would have been merged
differently: a step to a piece is allowed only if the model splits the pair
(last piece, piece) exactly there.  One path per prefix meets this, and it is the
model's own encoding.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from touchline.llm.shared import slices

MARK = "▁"
WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
#: Distinct words and pairs that a worker remembers; the words of the time before are kept until as many new ones are known.
MEMORY = 300_000


class Pairs(dict):
    """Whether a BPE model leaves two neighbours as they are, by the first one's id times the number of pieces plus the second one's."""

    def __init__(self, plain: SentencePieceProcessor, text: list[str]):
        self.plain, self.text = plain, text

    def __missing__(self, pair: int) -> bool:
        if len(self) >= MEMORY:
            self.clear()
        last, piece = divmod(pair, len(self.text))
        # Characters without a piece, whose id is -1, never merge.
        splits = self[pair] = last < 0 or self.plain.encode(self.text[last] + self.text[piece]) == [last, piece]
        return splits


class Pieces:
    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.prefixed = spec.normalizer_spec.add_dummy_prefix
        self.merging = spec.trainer_spec.model_type == spec.trainer_spec.BPE
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.id = {p.piece: i for i, p in enumerate(spec.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        self.text = [p.piece for p in spec.pieces]
        self.score = [p.score for p in spec.pieces]
        self.unknown = self.processor.unk_id()
        normal = [p.score for p in spec.pieces if p.type == kinds.NORMAL]
        self.unknown_score = min(normal, default=0.0) - 10.0
        byte = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        self.byte = byte if spec.trainer_spec.byte_fallback else {}
        raw = {i: bytes([b]) for b, i in byte.items()}
        surface = spec.trainer_spec.unk_surface.encode()
        control = {i for i, p in enumerate(spec.pieces) if p.type == kinds.CONTROL}
        self.bytes = [b"" if i in control else surface if i == self.unknown else raw.get(i) or t.replace(MARK, " ").encode()
                      for i, t in enumerate(self.text)]
        spec.normalizer_spec.add_dummy_prefix = False
        spec.normalizer_spec.remove_extra_whitespaces = False
        self.plain = SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.pairs = Pairs(self.plain, self.text)
        self.automaton()

    def automaton(self) -> None:
        """A trie of all pieces whose nodes also know where the longest shorter ending goes on, and which pieces end there, longest first."""
        self.steps, self.fail, self.ending = [{}], [0], [()]
        for piece, i in self.id.items():
            at = 0
            for letter in piece:
                at = self.steps[at].setdefault(letter, len(self.steps))
                if at == len(self.steps):
                    self.steps.append({})
                    self.fail.append(0)
                    self.ending.append(())
            self.ending[at] = ((len(piece), i),)
        level = list(self.steps[0].values())
        while level:
            for at in level:
                self.ending[at] += self.ending[self.fail[at]]
                for letter, further in self.steps[at].items():
                    shorter = self.fail[at]
                    while shorter and letter not in self.steps[shorter]:
                        shorter = self.fail[shorter]
                    self.fail[further] = self.steps[shorter].get(letter, 0)
            level = [further for at in level for further in self.steps[at].values()]

    def learn(self, words: Iterable[str]) -> None:
        """Encode distinct words in the order of their trie's depth-first walk."""
        steps, fail, ending, pairs, scores, size = self.steps, self.fail, self.ending, self.pairs, self.score, len(self.text)
        # For each end of a prefix: the automaton's node, and the score, last piece and its length on the way there.
        before, node, score, last, back = "", [0], [0.0], [-1], [0]
        for word in sorted(words):
            shared = len(commonprefix((before, word)))
            del node[shared + 1:], score[shared + 1:], last[shared + 1:], back[shared + 1:]
            at = node[-1]
            for end, letter in enumerate(word[shared:], shared + 1):
                while at and letter not in steps[at]:
                    at = fail[at]
                at = steps[at].get(letter, 0)
                if self.merging:  # one way only, so it needs no score
                    for length, piece in ending[at]:
                        if pairs[last[end - length] * size + piece]:
                            break
                    else:
                        length, piece = 1, -1
                else:
                    ways = [(score[end - length] + scores[piece], -length, piece) for length, piece in ending[at]]
                    if letter not in self.id:
                        ways.append((score[-1] + self.unknown_score, -1, -1))
                    total, length, piece = max(ways)
                    length = -length
                    score.append(total)
                node.append(at)
                last.append(piece)
                back.append(length)
            path, end = [], len(word)
            while end:
                if last[end] >= 0:
                    path.append(last[end])
                elif self.byte:
                    path += [self.byte[b] for b in reversed(word[end - 1].encode())]
                else:
                    path.append(self.unknown)
                end -= back[end]
            path.reverse()
            self.known[word] = array("i", path).tobytes()
            before = word

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        words = [WORD.findall(self.processor.normalize(t)) if t else [] for t in texts]
        if len(self.known) > MEMORY:
            self.before, self.known = self.known, {}
        new = set().union(*words) - self.known.keys()
        again = new & self.before.keys()
        self.known.update((w, self.before[w]) for w in again)
        self.learn(new - again)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), "int32") for w in words]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.prefixed and text[:1] == " " else text


@lru_cache(maxsize=2)
def pieces_of(model: bytes) -> Pieces:
    """One for each worker and model."""
    return Pieces(model)


def encode_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, piece_ids, decoded, lossless`` for every row of ``docs``.

    ``model`` is the content of a SentencePiece model file.  ``decoded`` is
    made from ``piece_ids`` alone; ``lossless`` says whether it equals the
    text.  It does unless the model's normalization changes the text or the
    text holds the mark character itself.  Null and empty texts have no
    pieces and decode to the empty text; null counts as empty.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = pieces.encode(texts)
                decoded = [pieces.decode(i) for i in ids]
                offsets = np.cumsum([0, *map(len, ids)], dtype="int32")
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                     pa.array(decoded, pa.string()), pa.array([a == b for a, b in zip(texts, decoded, strict=True)])],
                    ["doc_id", "piece_ids", "decoded", "lossless"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece_ids array<int>, decoded string, lossless boolean")
