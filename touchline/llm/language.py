"""The language of web pages from several kinds of evidence.

Bayes' rule adds up what the text's characters, the language that the markup
declares and the address's suffix say.  The prior is the host's own mix of
languages, smoothed towards that of its domain, which is smoothed towards
that of all pages, so a host with few pages leans on its neighbours.  These
counts come from the texts of all pages by grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from touchline.llm.shared import slices, stored
from touchline.llm.url_filter import host_of

#: Labelled documents of each language that the character model is fitted to, about; of a rarer language all.
MOST_LABELLED = 10_000
#: Hashed sequences of four bytes.
BUCKETS = 1 << 16
#: Neighbouring sequences overlap, so each counts as this much independent evidence.
INDEPENDENT = 0.25
#: Pages' worth of belief that a host or domain takes from the level above, or an observation from the overall mix.
SMOOTHING = 5.0
MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[a-z#0-9]{1,8};"


@dataclass
class CharacterModel:
    languages: list[str]
    #: Log probability of every hashed sequence, one row for each language.
    log: np.ndarray


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all sequences of four bytes, and where each text's start."""
    data = pc.fill_null(pc.utf8_lower(texts.cast(pa.string())), "")
    offsets = np.frombuffer(data.buffers()[1], "int32")[data.offset : data.offset + len(data) + 1].astype("int64")
    b = np.frombuffer(data.buffers()[2] or b"", "uint8")[offsets[0] : offsets[-1]].astype("uint32")
    offsets = offsets - offsets[0]
    joined = np.zeros(len(b), "uint32")
    if len(b) > 3:
        joined[:-3] = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24
    return (joined * np.uint32(0x9E3779B1)) >> np.uint32(16), offsets


def fit_characters(docs: DataFrame) -> CharacterModel:
    """Fitted to about ``MOST_LABELLED`` rows of every language in ``docs`` (``doc_id, text, lang``), the same ones in every run."""
    sizes = stored(docs.where("lang is not null").groupBy("lang").agg(F.count("*").alias("size")), "languages")
    languages = sorted(r["lang"] for r in sizes.select("lang").collect())
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) * F.col("size") < F.lit(MOST_LABELLED << 30)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS), "int64")
        for batch in batches:
            for part in slices(batch, "text"):
                found, offsets = _sequences(part.column("text"))
                row = np.repeat([languages.index(x) for x in part.column("lang").to_pylist()], np.diff(offsets)).astype("int64")
                total += np.bincount(row * BUCKETS + found, minlength=total.size).reshape(total.shape)
        row, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(bucket), pa.array(total[row, bucket])], ["row", "bucket", "n"])

    rows = docs.select("doc_id", "text", "lang").join(F.broadcast(sizes), "lang").where(chosen).select("text", "lang").mapInArrow(count, "row long, bucket long, n long")
    counted = rows.groupBy("row", "bucket").agg(F.sum("n").alias("n")).toPandas().to_numpy("int64")
    made = np.full((max(1, len(languages)), BUCKETS), 0.5)
    np.add.at(made, (counted[:, 0], counted[:, 1]), counted[:, 2])
    return CharacterModel(languages or ["und"], np.log(made / made.sum(1, keepdims=True)).astype("float32"))


def text_evidence(text: Column, model: CharacterModel) -> Column:
    """For every language of the model the log likelihood of the text, the greatest being 0."""

    @arrow_udf("array<double>")
    def evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            made = [np.empty((0, len(model.languages)))]
            for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
                found, offsets = _sequences(part.column("text"))
                sums = np.stack([np.concatenate([[0.0], np.cumsum(row[found], dtype="float64")]) for row in model.log])
                own = (sums[:, offsets[1:]] - sums[:, offsets[:-1]]).T * INDEPENDENT
                made.append(own - own.max(axis=1, keepdims=True))
            flat = np.concatenate(made)
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1, dtype="int32") * flat.shape[1]), pa.array(flat.ravel()))

    return evidence(text)


def _shares(logs: Column) -> Column:
    """Probabilities from log weights."""
    return F.transform(F.array(logs), lambda x: F.transform(
        F.array(F.aggregate(x, F.lit(0.0), lambda a, b: a + F.exp(b - F.array_max(x)))), lambda total: F.transform(x, lambda v: F.exp(v - F.array_max(x)) / total))[0])[0]


def identify_languages(pages: DataFrame, model: CharacterModel) -> DataFrame:
    """``page_id, lang, probability, text_lang, declared, host`` for every row of ``pages`` (``page_id, url, html``).

    ``text_lang`` is what the text alone says.  A null or empty page is judged
    by its address and host; a null address has an empty host, which counts as any other host.
    """
    n = len(model.languages)
    known = F.array(*map(F.lit, model.languages))
    host = host_of(F.col("url"))
    declared = F.lower(F.regexp_extract("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    read = stored(pages.select(
        "page_id", host.alias("host"), F.substring_index(host, ".", -2).alias("domain"), F.substring_index(host, ".", -1).alias("suffix"),
        F.when(F.array_contains(known, declared), declared).otherwise("").alias("declared"),
        text_evidence(F.regexp_replace("html", MARKUP, " "), model).alias("text")), "page-texts")

    share = _shares(F.col("text"))
    sums = lambda column=None: [F.sum(share[i] if column is None else F.col(column)[i]).alias(f"n{i}") for i in range(n)]
    as_array = lambda name: F.array(*(F.col(f"n{i}") for i in range(n))).alias(name)
    total = lambda counts: F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    smooth = lambda counts, above: F.zip_with(counts, above, lambda c, p: (c + SMOOTHING * p) / (total(counts) + SMOOTHING))

    hosts = stored(read.groupBy("host", "domain", "suffix").agg(*sums()).select("host", "domain", "suffix", as_array("own")), "page-hosts")
    by = lambda column: hosts.groupBy(column).agg(*sums("own")).select(column, as_array(f"by_{column}"))
    overall = hosts.agg(*sums("own")).first()
    overall = [(overall[i] or 0.0) + 1 for i in range(n)]
    mix = F.array(*(F.lit(x / sum(overall)) for x in overall))
    # How likely a suffix or a declaration is in each language, against how likely it is at all.
    lift = lambda counts: F.zip_with(smooth(counts, mix), mix, lambda s, p: F.ln(s / p))
    priors = stored(hosts.join(by("domain"), "domain").join(by("suffix"), "suffix").select(
        "host", F.zip_with(F.transform(smooth(F.col("own"), smooth(F.col("by_domain"), mix)), F.ln), lift(F.col("by_suffix")), lambda a, b: a + b).alias("prior")), "host-priors")
    markup = read.groupBy("declared").agg(*sums()).select("declared", as_array("counts")).select("declared", F.when(F.col("declared") == "", F.array_repeat(F.lit(0.0), n)).otherwise(lift(F.col("counts"))).alias("markup"))

    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    best = lambda values: F.element_at(known, F.array_position(values, F.array_max(values)).cast("int"))
    judged = read.join(F.broadcast(markup), "declared").join(priors, "host").withColumn("shares", _shares(add(add(F.col("text"), F.col("markup")), F.col("prior"))))
    return judged.select("page_id", best(F.col("shares")).alias("lang"), F.array_max("shares").alias("probability"), best(F.col("text")).alias("text_lang"), "declared", "host")
