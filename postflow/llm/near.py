"""Near copies among documents, by weighted MinHash.

A document is the weighted set of its runs of five words: how often a run
occurs, times a factor that falls a little with the share of documents that
have it.  Improved consistent weighted sampling draws 64 samples from the set;
two documents draw the same with the probability of their weighted Jaccard
similarity.  Documents that agree in a band of samples are compared, first by
all samples, then exactly, and what is similar enough is linked.  A class is
all that links connect.

Texts with the same words are one text here from the start, so thousands of
copies cost one comparison at most.  All pairs of a small band are compared.  A
larger band's members are first compared with one of them, its head, which
mostly brings them into one class; those left outside it are then compared
exactly with all members of other classes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.graph import components
from postflow.llm.staging import map_batches, maybe_among, read_table, staged, text_slices
from postflow.llm.words import M1, M2, mixed, run_hashes, word_hashes

RUN = 5
SIMILARITY = 0.8
SAMPLES = 64
#: Samples that the members of a band agree in.
BAND = 4
#: Pairs whose samples agree less are not compared exactly: four standard deviations under the threshold.
LEAST_AGREEMENT = 0.6
#: Documents are counted by the hash of a run, in so many buckets.
BUCKETS = 1 << 16
#: Runs sampled together, so that the numbers of one step stay in the processor's cache.
RUNS_AT_ONCE = 32_000
#: A run that one document has weighs so much more than one that all have.  Small, as otherwise the
#: words that many copies share would count so little that any change set the copies apart.
SPREAD = 0.25
#: Bands of so few members have all their pairs compared.
SMALL = 8
#: Bytes of the texts that one task compares with each other; larger bands are dealt to several.
BLOCK = 8_000_000


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes | None]]:
    """Distinct runs of each text in order of text: hash, times, number for each text; and a digest of its words."""
    words, counts = word_hashes(texts)
    runs, row, _ = run_hashes(words, counts, RUN)
    starts = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < RUN))  # all their words are one run
    whole = np.array([np.frombuffer(hashlib.md5(words[starts[i] : starts[i] + counts[i]]).digest()[:8], np.uint64)[0] for i in short], np.uint64)
    runs, row = np.concatenate([runs, whole]), np.concatenate([row, short])
    # One sort by a number for text and run together brings repeats side by side, faster than a sort by two keys.
    keys = mixed(runs + row.astype(np.uint64) * M2)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(runs) else np.zeros(0, np.int64)
    times, kept = np.diff(np.append(first, len(runs))), order[first]
    order = np.argsort(kept)
    if len(short):
        order = order[np.argsort(row[kept[order]], kind="stable")]
    times, kept = times[order], kept[order]
    digests = [hashlib.md5(words[a : a + n]).digest() if n else None for a, n in zip(starts.tolist(), counts.tolist(), strict=True)]
    return runs[kept], times, row[kept], np.bincount(row[kept], minlength=len(counts)), digests


def _bucket(runs: np.ndarray) -> np.ndarray:
    return (runs & np.uint64(BUCKETS - 1)).astype(np.int64)


def run_weights(docs: DataFrame) -> np.ndarray:
    """The factor of each bucket of runs, from the number of documents that have one of its runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in text_slices(batches):
            words, counts = word_hashes(batch.column("text"))
            runs, row, _ = run_hashes(words, counts, RUN)
            pairs = np.unique(row * BUCKETS + _bucket(runs))
            total[:BUCKETS] += np.bincount(pairs % BUCKETS, minlength=BUCKETS)
            total[BUCKETS] += batch.num_rows
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there.astype(np.int32)), pa.array(total[there])], ["bucket", "n"])

    found = map_batches(docs.select("text"), run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS + 1)
    total[found["bucket"].to_numpy(int)] = found["n"].to_numpy()
    rare = np.log((total[BUCKETS] + 1) / (total[:BUCKETS] + 1)) / np.log(total[BUCKETS] + 2)
    return (1 + SPREAD * np.clip(rare, 0, 1)).astype(np.float32)


@cache
def _gamma() -> tuple[np.ndarray, np.ndarray]:
    """Quantiles of the Gamma(2, 1) distribution at the middles of 65,536 equal steps, and their logarithms."""
    u = (np.arange(1 << 16) + 0.5) / (1 << 16)
    low, high = np.zeros_like(u), np.full_like(u, 40.0)
    for _ in range(60):
        x = (low + high) / 2
        less = 1 - (1 + x) * np.exp(-x) < u
        low, high = np.where(less, x, low), np.where(less, high, x)
    return ((low + high) / 2).astype(np.float32), np.log((low + high) / 2).astype(np.float32)


def samples(runs: np.ndarray, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``SAMPLES`` numbers for each text; the texts' distinct runs lie one after the other, ``counts`` of each."""
    ends = np.cumsum(counts)
    cuts = [0, *(np.flatnonzero(np.diff(ends // RUNS_AT_ONCE)) + 1).tolist(), len(counts)]
    parts = [_drawn(runs[ends[a] - counts[a] : ends[b - 1]], weights[ends[a] - counts[a] : ends[b - 1]], counts[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]
    return np.concatenate(parts) if parts else np.zeros((0, SAMPLES), np.int32)


def _drawn(runs: np.ndarray, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
    gamma, log_gamma = _gamma()
    log_weight = np.log(weights).astype(np.float32)
    starts, row = np.cumsum(counts) - counts, np.repeat(np.arange(len(counts)), counts)
    out = np.zeros((len(counts), SAMPLES), np.int32)
    for k in range(SAMPLES):
        h = (runs ^ np.uint64((k + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * M1
        h = (h ^ (h >> np.uint64(32))) * M2
        r = gamma[(h >> np.uint64(48)).astype(np.int32)]
        c = log_gamma[((h >> np.uint64(32)) & np.uint64(0xFFFF)).astype(np.int32)]
        beta = ((h >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.float32) * np.float32(2**-16)
        t = np.floor(log_weight / r + beta)
        a = c - r * (t - beta) - r
        least = np.flatnonzero(a == np.repeat(np.minimum.reduceat(a, starts), counts))[::-1]
        out[row[least], k] = mixed(runs[least] + (t[least].astype(np.int64).astype(np.uint64) + np.uint64(k)) * M2).astype(np.uint32).view(np.int32)
    return out


def sample_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_bytes`` of its text, the digest of its words and its samples; both NULL for a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            runs, times, _, counts, digests = _shingles(batch.column("text"))
            has = np.flatnonzero(counts)
            drawn = samples(runs, times * shared.value[_bucket(runs)], counts[has])
            ends = np.concatenate([[0], np.cumsum(np.where(counts > 0, SAMPLES, 0))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(drawn.ravel()))
            sizes = pc.binary_length(batch.column("text")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(digests, pa.binary()), lists], ["doc_id", "n_bytes", "digest", "samples"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, n_bytes long, digest binary, samples array<int>")


def compare(pairs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``a``, ``b`` and the exact similarity of ``text_a`` and ``text_b``."""
    shared = pairs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = []
                for side in ("text_a", "text_b"):
                    runs, times, row, counts, _ = _shingles(batch.column(side))
                    sets.append((runs, times * shared.value[_bucket(runs)], row))
                runs, weight, row = (np.concatenate(x) for x in zip(*sets, strict=True))
                total = np.bincount(row, weight, batch.num_rows)
                order = np.lexsort((runs, row))
                runs, weight, row = runs[order], weight[order], row[order]
                twice = np.flatnonzero((runs[1:] == runs[:-1]) & (row[1:] == row[:-1]))
                common = np.bincount(row[twice], np.minimum(weight[twice], weight[twice + 1]), batch.num_rows)
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(common / np.maximum(total - common, 1e-9))], ["a", "b", "similarity"])

    return map_batches(pairs.select("a", "b", "text_a", "text_b"), run, "a long, b long, similarity double")


def _small_groups(members: DataFrame) -> DataFrame:
    """All pairs in bands of at most ``SMALL`` members."""
    one = members.groupBy("band").agg(F.collect_list("id").alias("all")).select("all", F.explode("all").alias("a"))
    return one.select("a", F.explode(F.filter("all", lambda b: b > F.col("a"))).alias("b"))


def _joined(ids: np.ndarray, classes: np.ndarray, leads: np.ndarray, counts: np.ndarray, runs: np.ndarray, weights: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links that join the classes of all similar texts of which one leads; ``runs`` and ``weights`` are those of the texts in turn."""
    has = counts > 0
    ids, leads, counts = ids[has], leads[has], counts[has]
    label = np.unique(classes[has], return_inverse=True)[1]
    names, codes = np.unique(runs, return_inverse=True)
    ends = np.cumsum(counts)
    starts, links, held = ends - counts, [], np.zeros(len(names))
    total = np.add.reduceat(weights, starts) if len(ids) else weights
    for i in np.flatnonzero(leads):
        other = label != label[i]
        if not other.any():
            break
        own = slice(starts[i], ends[i])
        held[codes[own]] = weights[own]
        common = np.add.reduceat(np.minimum(held[codes], weights), starts)
        held[codes[own]] = 0
        similar = np.flatnonzero(other & (common / np.maximum(total[i] + total - common, 1e-9) >= similarity))
        found, first = np.unique(label[similar], return_index=True)
        links += [(ids[i], ids[j]) for j in similar[first]]
        label[np.isin(label, found)] = label[i]
    return links


def group_links(members: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that join the classes of similar texts in each ``group``.

    ``members`` has ``group``, ``id``, ``class``, ``leads`` and ``text``; texts
    that lead are compared with all others of their group.  A link is given for
    each class that a text joins, not for each similar pair.
    """
    shared = members.sparkSession.sparkContext.broadcast(weights)

    def links(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        found = np.array(_joined(*(np.concatenate(x) for x in zip(*parts, strict=True)), similarity), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(found.min(axis=1)), pa.array(found.max(axis=1))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts = None, []
        for batch in text_slices(batches):
            runs, times, _, counts, _ = _shingles(batch.column("text"))
            values = times * shared.value[_bucket(runs)].astype(float)
            groups, ids, classes, leads = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("group", "id", "class", "leads"))
            ends = np.concatenate([[0], np.cumsum(counts)])
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
            for a, b in pairwise(cuts):
                if parts and groups[a] != group:
                    yield links(parts)
                    parts = []
                group, own = groups[a], slice(ends[a], ends[b])
                parts.append((ids[a:b], classes[a:b], leads[a:b], counts[a:b], runs[own], values[own]))
        if parts:
            yield links(parts)

    together = members.select("group", "id", "class", "leads", "text").repartition("group").sortWithinPartitions("group", "id")
    return map_batches(together, run, "a long, b long").distinct()


def _divided(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members of larger bands that ``links`` leave in several classes, dealt to groups of about ``BLOCK`` bytes.

    Members outside the class of their band's head lead.  Together with the
    others they fit one group for most bands; in a larger band each block of
    them meets each block of all members.
    """
    classes = staged(components(links), "near-copies")
    of_head = classes.select(F.col("id").alias("head"), F.col("component").alias("main"))
    known = members.join(classes, "id", "left").join(of_head, "head", "left")
    known = known.select("id", "band", "n_bytes", F.coalesce("component", "id").alias("class"), F.coalesce("main", "head").alias("main"))
    known = staged(known.withColumn("leads", F.col("class") != F.col("main")), "near-copies")
    blocks = lambda size: F.ceil(F.sum(size) / BLOCK).cast("int")
    bands = known.groupBy("band").agg(blocks("n_bytes").alias("all"), blocks(F.when(F.col("leads"), F.col("n_bytes"))).alias("leading"))
    dealt = known.join(bands.where("leading > 0"), "band")
    block, leading = F.pmod(F.xxhash64("id"), F.col("all")).cast("int"), F.pmod(F.xxhash64("id", F.lit(1)), F.col("leading")).cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("leading") - 1), lambda i: F.struct(i.alias("i"), block.alias("j")))
    led = F.transform(F.sequence(F.lit(0), F.col("all") - 1), lambda j: F.struct(leading.alias("i"), j.alias("j")))
    places = F.explode(F.when(F.col("leads"), F.array_union(met, led)).otherwise(met)).alias("place")
    dealt = dealt.select("id", "band", "class", "leads", leading.alias("own"), places)
    return dealt.select(F.xxhash64("band", "place.i", "place.j").alias("group"), "id", "class", (F.col("leads") & (F.col("own") == F.col("place.i"))).alias("leads"))


def band_links(docs: DataFrame, texts: DataFrame, dealt: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that connect the similar texts among those that share a band.

    ``dealt`` has ``id``, ``band`` and ``n_bytes``, the size of the text.  A
    band's members are compared with its head, and all with each other where
    they are few.  Whatever is still in different classes of a larger band,
    such as texts made from a common template, is compared exactly.
    """
    samples_of = lambda name: texts.select(F.col("id").alias(name), F.col("samples").alias(f"samples_{name}"))
    agree = F.aggregate(F.zip_with("samples_a", "samples_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    sizes = dealt.groupBy("band").agg(F.count("*").alias("size"), F.min("id").alias("head")).where("size > 1")
    members = staged(dealt.join(sizes, "band"), "near-copies")
    few = F.col("size") <= SMALL
    pairs = members.where(~few & (F.col("id") != F.col("head"))).select(F.col("head").alias("a"), F.col("id").alias("b"))
    pairs = pairs.unionByName(_small_groups(members.where(few))).distinct()
    pairs = pairs.join(samples_of("a"), "a").join(samples_of("b"), "b").where(agree >= LEAST_AGREEMENT * SAMPLES).select("a", "b")
    pairs = staged(pairs, "near-copies")
    compared = maybe_among(docs.select("doc_id", "text"), pairs.select(F.explode(F.array("a", "b"))))
    text = lambda name: compared.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    found = compare(pairs.join(text("a"), "a").join(text("b"), "b"), weights)
    links = staged(found.where(F.col("similarity") >= similarity).select("a", "b"), "near-copies")
    left = staged(_divided(members.where(~few), links), "near-copies")
    texts_left = maybe_among(docs.select("doc_id", "text"), left.select("id")).withColumnRenamed("doc_id", "id")
    return links.unionByName(staged(group_links(left.join(texts_left, "id"), weights, similarity), "near-copies"))


def near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the least id of its class) and ``links`` of its text.

    Texts without words, NULL included, are classes of their own.  Rows without
    an id have no class.  Repeated rows give repeated rows.
    """
    weights = run_weights(docs)
    drawn = staged(sample_documents(docs, weights), "near-copies")
    texts = drawn.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("samples").alias("samples"), F.max("n_bytes").alias("n_bytes"))
    texts = staged(texts, "near-copies")

    bands = F.array(*(F.xxhash64(F.lit(i), F.slice("samples", i * BAND + 1, BAND)) for i in range(SAMPLES // BAND)))
    links = band_links(docs, texts, texts.select("id", "n_bytes", F.explode(bands).alias("band")), weights, similarity)
    degree = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("links"))
    classes = texts.select("digest", "id").join(components(links), "id", "left").join(degree, "id", "left")
    classes = classes.select("digest", F.coalesce("component", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    found = drawn.select("doc_id", "digest").join(classes, "digest", "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id"))
    return found.select("doc_id", own.alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_copies(read_table(spark, folder, "documents"))
