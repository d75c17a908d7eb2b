"""Corpus jobs against brute-force statements of their results, odd rows included.

All texts, names and numbers here are made up for the tests.
"""

from __future__ import annotations

import gzip
import random
import re
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postflow.llm import graph, language, near, packing, pieces, privacy, quality, staging, token_files, topk, units, warc

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "su", "no") for b in ("ban", "der", "fin", "gol", "hem", "pix", "zur")]
SCHEMA = "doc_id long, text string, source string, lang string, score double, sequence_id string"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(f"{pick.choice(WORDS)}{pick.choice(WORDS)}" for _ in range(n))


ODD = [None, "", " ", "\n\t", "  a  b ", "<|endoftext|>", "é ñ 日本語 😀", "x" * 5000, "'s 's", "tie", "tie"]


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, odd texts, repeated rows, a missing id and columns named like results."""
    texts = [prose(i, 30 + 40 * i) for i in range(12)] + ODD
    rows = [(i, t, f"s{i % 3}", "aa", 1.0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_ids_of_parts_are_ids_of_the_whole():
    pick = random.Random(1)
    bits = ["a", "The", " ", "  ", "\n", "é", "'s", "12", "!!", "\t", "漢", "\x00", "́", "\x85", "<|endoftext|>"]
    texts = ["".join(pick.choices(bits, k=pick.randint(0, 12))) for _ in range(4000)] + ODD
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokens = units.TokenizerEncoder(units.tokenizer_file(name))
        ids, lengths = tokens.encode(pa.array(texts, pa.string()))
        want = [e.ids for e in tokens.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
        assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == want


def test_best_segmentation_of_words():
    model = pieces.PieceEncoder(units.tokenizer_file("piece_bpe_32k.model"))
    value = {}
    for size, (_, ids, scores) in model.table.items():
        for i, s in zip(ids.tolist(), scores.tolist(), strict=True):
            a = model.surface_starts[i]
            value[bytes(model.surface[a : a + model.surface_lengths[i]]).decode()] = s

    def best(word: str) -> float:
        sums = [0.0]
        for end in range(1, len(word) + 1):
            options = [sums[a] + value[word[a:end]] for a in range(max(0, end - model.longest), end) if word[a:end] in value]
            sums.append(max(options, default=sums[end - 1] + model.unknown))
        return sums[-1]

    by_id = {int(i): s for _, ids, scores in model.table.values() for i, s in zip(ids, scores, strict=True)}
    words = [" " + w for w in prose(3, 60).split()] + [" the", " tokenization"]
    for word, ids in zip(words, model.encode_parts(words, [False] * len(words)), strict=True):
        assert sum(by_id[i] for i in ids) == pytest.approx(best(word))


def test_pieces_spell_the_text_again(spark, docs, none):
    model = units.tokenizer_file("piece_bpe_32k.model")
    want = sorted((r.doc_id or -1, r.text or "") for r in docs.collect())
    got = pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect()
    assert sorted((r.doc_id or -1, r.text) for r in got) == want
    assert sorted(map(str, pieces.encode_and_spell(docs, model).collect())) == sorted(map(str, got))
    assert pieces.encode_pieces(none, model).count() == 0


def test_packing_places_every_token_once(spark, docs, none):
    tokenizer = units.tokenizer_file("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, tokenizer, 64).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        places.sort()
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in pairwise(places)) and sum(places[-1]) <= 64
    library = units.TokenizerEncoder(tokenizer).tokenizer
    total = sum(len(library.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    assert sum(r.length for r in rows) == total
    assert packing.pack_documents(none, tokenizer).count() == 0


def test_fixed_pairs_leave_the_optimum():
    def fewest(items: list[int], room: int) -> int:
        found = [len(items)]

        def go(i: int, used: list[int]) -> None:
            if len(used) >= found[0]:
                return
            if i == len(items):
                found[0] = len(used)
                return
            for k in range(len(used)):
                if used[k] + items[i] <= room:
                    go(i + 1, [*used[:k], used[k] + items[i], *used[k + 1 :]])
            go(i + 1, [*used, items[i]])

        go(0, [])
        return found[0]

    pick = random.Random(2)
    for _ in range(300):
        room = pick.randint(3, 20)
        counts = np.bincount([pick.randint(1, room) for _ in range(pick.randint(1, 8))], minlength=room + 1)
        items = [n for n in range(room, 0, -1) for _ in range(counts[n])]
        fixed = sum(times for *_, times in packing.dominant_pairs(counts))
        rest = [n for n in range(room, 0, -1) for _ in range(counts[n])]
        assert fixed + (fewest(rest, room) if rest else 0) == fewest(items, room)


def test_token_files_hold_all_ids_in_order(spark, docs, none, tmp_path):
    tokenizer = units.tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(docs, str(tmp_path / "a"), tokenizer, size=32)
    got = sorted(token_files.read_documents(spark, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    library = units.TokenizerEncoder(tokenizer).tokenizer
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    at = 0
    for r, g in zip(rows, got, strict=True):
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (g.doc_id, g.start, g.n_tokens, g.ids_crc32) == (r.doc_id, at, len(ids), zlib.crc32(ids))
        at += len(ids)
    token_files.write_token_files(none, str(tmp_path / "b"), tokenizer)
    assert token_files.read_documents(spark, str(tmp_path / "b")).count() == 0


def test_sequences_are_read_in_place():
    data = token_files.file_bytes(pa.array([1, 2]), np.arange(10, dtype=np.uint16), np.array([4, 6]), size=4)
    file = token_files.TokenFile(pa.py_buffer(data))
    ids, there = file.sequence(2)
    assert ids[there].tolist() == [8, 9] and not ids.flags.owndata


def test_quality_counts(spark, docs, none):
    repeats = spark.createDataFrame([(100, "one two three four five six seven eight nine " * 3 + "\nline\nline\n#|", "s1")], "doc_id long, text string, source string")
    every = docs.select("doc_id", "text", "source").unionByName(repeats)
    got = {r.doc_id: r for r in quality.judge(every).collect()}
    for doc_id, text, _ in every.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, w in enumerate(runs) if runs.count(w) > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[doc_id]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
    assert quality.judge(none).count() == 0


def test_a_small_host_is_judged_with_the_others(spark):
    rows = [(h, i < bad) for h, n, bad in (("good", 500, 20), ("bad", 500, 450), ("small", 2, 1), *((f"h{k}", 100, 5) for k in range(8))) for i in range(n)]
    got = {r.host: r for r in quality.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert not got["bad"].host_accepted and got["good"].host_accepted
    assert got["small"].host_accepted and got["small"].host_rate < 0.5


def test_languages_of_unseen_texts(spark, docs, none):
    make = lambda seed, ends: " ".join(w + random.Random(seed + i).choice(ends) for i, w in enumerate(prose(seed, 25).split()))
    rows = [(i, make(i * 100, ("heit", "ung")) if i % 2 else make(i * 100, ("ción", "ado")), "xx" if i % 2 else "yy") for i in range(80)]
    every = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(every.where("doc_id < 60"))
    assert language.identify(every.where("doc_id >= 60"), model).where("lang_pred != lang OR score < 0.5").count() == 0
    odd = {r.text: r.lang_pred for r in language.identify(docs, model).collect()}
    assert odd[None] == odd[""] == odd[" "] == "und" and odd["tie"] != "und"
    assert language.identify(docs, language.fit(none)).where("lang_pred != 'und'").count() == 0


def test_surrogates_keep_kind_and_identity(spark):
    texts = ["Mr. John Solbek wrote from j.solbek@mail.example.com", "Mrs Solbek: +1 (017) 555-7713, 017-555-7713", "J.SOLBEK@MAIL.EXAMPLE.COM 4751916961102597 1234567890123456", "10.1.2.3.", "clean", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    new = [r.text for r in privacy.hide_personal_data(rows, "key").orderBy("doc_id").collect()]
    for old in ("Solbek", "solbek", "SOLBEK", "555-7713", "4751916961102597", "10.1.2.3"):
        assert not any(old in (t or "") for t in new)
    family = re.fullmatch(r"Mr\. \w+n (\w+) wrote from (\S+@\S+)", new[0])
    phones = re.fullmatch(rf"Mrs {family[1]}: \+1 \((\d{{3}})\) (\d{{3}}-\d{{4}}), (\d{{3}})-(\d{{3}}-\d{{4}})", new[1])
    assert phones[1] == phones[3] and phones[2] == phones[4]
    assert new[2].startswith(family[2].upper()) and new[2].endswith(" 1234567890123456")
    assert re.fullmatch(r"\d+\.\d+\.\d+\.\d+\.", new[3]) and new[4:] == ["clean", "", None]


def test_only_texts_that_may_mention_something_are_searched(spark):
    """The quick look misses no match, whatever stands around it, and spares ordinary texts with numbers and names."""
    pick = random.Random(7)
    parts = ["Mr. ", "Anna ", "Solbek", "О", "Госпожа ", "Иванова", "a@b.org", "10.1.2.3", "(017) ", "555-7713", "+1.017 555 7713", "4111 1111 1111 1111", "0aF1" * 8, "1", "42", ".", "-", " ", "x", "("]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 5))) for _ in range(5000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found, spared = F.col("text").rlike(privacy.ENTITY), ~privacy.may_mention(F.col("text"))
    assert rows.where(found).count() > 1000 and rows.where(found & spared).count() == 0
    plain = spark.createDataFrame([("In 2019 Solbek sold 1,200 boats. Then 17 more.",), ("",), ("Anna and Mr. x",)], "text string")
    assert plain.where(spared).count() == 3


def test_cards_beside_other_numbers(spark):
    # Well-known test numbers of card networks, not real cards.
    texts = ["4111111111111111 12/27", "4111 1111 1111 1111 123", "7 4111111111111111", "3782 822463 10005 1234", "41111111 11111111"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in privacy.hide_personal_data(rows, "k").orderBy("doc_id").collect()]
    assert not any(re.search("4111111111111111|378282246310005", re.sub(r"\D", "", t)) for t in got)
    assert got[0].endswith(" 12/27") and got[1].endswith(" 123") and got[2].startswith("7 ") and got[3].endswith(" 1234")


def test_no_two_entities_share_a_surrogate(spark, monkeypatch):
    tight = lambda entity, attempt, secret: F.pmod(F.xxhash64(entity, attempt), F.lit(40)).cast("string")
    monkeypatch.setattr(privacy, "surrogate", tight)
    found = spark.range(25).select(F.concat_ws(privacy.SEPARATOR, F.lit("phone"), F.format_string("n%d", "id")).alias("entity"))
    later = privacy.later_attempts(found, "key")
    used = found.join(later, "entity", "left").select(tight(F.col("entity"), F.coalesce("attempt", F.lit(0)), "key").alias("v"))
    assert later.count() > 0 and used.distinct().count() == 25


def test_best_products_are_exact(spark):
    pick = np.random.default_rng(1)
    vectors = pick.integers(-9, 10, (300, 6))
    vectors[50:120] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (None, [1]), (400, []), (401, [3])], "vec_id long, vector array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_products(table, table.where("vec_id % 10 = 0"), 5, block=64, query_block=8).collect()}
    want = {}
    for q in range(0, 300, 10):
        order = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        want |= {(q, k): (i, -s) for k, (s, i) in enumerate(order, 1)}
    assert got == want
    assert topk.top_products(table.limit(0), table.limit(0), 5).count() == 0


def test_query_vectors_are_never_broadcast_with_their_copies(spark, tmp_path):
    spark.range(50).selectExpr("id AS vec_id", "array(id, 1L) AS vector").write.parquet(str(tmp_path / "vectors"))
    table = spark.read.parquet(str(tmp_path / "vectors"))
    found = topk.top_products(table, table.where("vec_id % 10 = 0"), 1, block=4)
    assert {(r.query_id, r.vec_id) for r in found.collect()} == {(i, 49) for i in range(10, 50, 10)} | {(0, 1)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_near_copies_are_classed(spark, docs, none):
    base = prose(50, 200).split()
    change = lambda at: " ".join("changed" if i in at else w for i, w in enumerate(base))
    rows = [(200, " ".join(base)), (201, change({7})), (202, change({90})), (203, "  ".join(base)), (204, prose(51, 200)), (205, change(set(range(0, 200, 4))))]
    every = docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r.class_id for r in near.near_copies(every).collect()}
    assert [got[i] for i in range(200, 206)] == [200, 200, 200, 200, 204, 205]
    assert got[21] == got[22] and got[13] == 13 and got[None] is None and all(got[i] == i for i in range(12))
    assert near.near_copies(none).count() == 0


def test_near_copies_behind_an_unlike_head(spark):
    """Many pairs of near copies fill one template, so that texts of other pairs come first in most bands."""
    template, pick, rows = prose(70, 350).split(), random.Random(71), []
    for i in range(150):
        own = template + prose(100 + i, 50).split()
        at = set(pick.sample(range(10, 340, 6), 6))
        rows += [(i, " ".join(own)), (1000 + i, " ".join(f"changed{i}" if k in at else w for k, w in enumerate(own)))]
    got = {r.doc_id: r.class_id for r in near.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i % 1000 for i in got}


def test_near_copies_among_many_made_from_one_template(spark, monkeypatch):
    """All texts fill one template and are nearly as alike as copies, in bands too large for one task."""
    monkeypatch.setattr(near, "BLOCK", 300_000)
    template, pick, rows = prose(72, 180).split(), random.Random(73), []
    for i in range(800):
        own, at = template + prose(10_000 + i, 20).split(), pick.sample(range(10, 170, 8), 2)
        rows += [(i, " ".join(own)), (10_000 + i, " ".join(f"changed{i}" if k in at else w for k, w in enumerate(own)))]
    got = {r.doc_id: r.class_id for r in near.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 0.86).collect()}
    assert got == {i: i % 10_000 for i in got}


def test_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 105), (105, 103), (7, 7)]
    got = {r.id: r.component for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {100: 100, 103: 100, 105: 100}


def test_documents_that_may_be_named(spark):
    docs = spark.range(-500, 20_000).selectExpr("id AS doc_id", "'text' AS text")
    ids = spark.range(-500, 20_000, 7)
    got = [r.doc_id for r in staging.maybe_among(docs, ids).collect()]
    assert set(got) >= set(range(-500, 20_000, 7))
    assert len(got) == len(set(got)) < 3_200


def test_surrogates_have_a_secret_key_by_default(spark):
    made = privacy.surrogate_key(spark)
    try:
        assert len(made) == 64 and privacy.surrogate_key(spark) == made
        spark.conf.set(privacy.KEY, "chosen")
        assert privacy.surrogate_key(spark) == "chosen"
    finally:
        spark.conf.unset(privacy.KEY)


def test_archive_audit_finds_flipped_bytes(spark, tmp_path):
    """Bytes are flipped in the stored file itself, wherever they lie in a record."""
    pages = spark.createDataFrame([(i, f"http://h/{i}", f"<p>{prose(i, 50)}</p>") for i in range(60)] + [(None, None, None)], "page_id long, url string, html string")
    warc.write_archive(warc.stored_records(pages).coalesce(1), str(tmp_path / "a"))
    first = warc.archive_records(spark, str(tmp_path / "a")).cache()
    rows = sorted(first.collect(), key=lambda r: r.offset)
    assert len(rows) == 61 and all(r.record_id for r in rows)
    assert warc.audit(first, first).count() == 0

    file = next((tmp_path / "a").glob("part-*"))
    assert gzip.decompress(file.read_bytes()).count(b"WARC/1.1") == 61
    data = bytearray(file.read_bytes())
    hit = {rows[3]: 0, rows[20]: 5, rows[40]: rows[40].length // 2, rows[60]: rows[60].length - 1}
    for row, at in hit.items():
        data[row.offset + at] ^= 1
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / file.name).write_bytes(data)
    found = warc.audit(first, warc.archive_records(spark, str(tmp_path / "b"))).collect()
    assert {(r.offset, r.record_id, r.status) for r in found} == {(r.offset, r.record_id, "changed") for r in hit}


def test_archive_audit_equals_a_comparison_of_all_records(spark):
    """Listings made up for the test: records of 40 files, of which one replica lacks, adds and changes some."""
    pick = random.Random(5)
    places = [(f"f{i % 40}", pick.randrange(1 << 22)) for i in range(3000)]
    first = {place: (100, f"r{i}", f"{i}") for i, place in enumerate(places)}
    second = dict(first)
    for place in pick.sample(sorted(first), 30):
        del second[place]
    second |= {("f3", 1 << 30): (5, "new", "x"), ("other", 0): (5, "new", "x")}
    second |= {place: (100, "", "damaged") for place in pick.sample(sorted(second), 30)}
    listing = lambda records: spark.createDataFrame([(*p, *r) for p, r in records.items()], "file string, offset long, length long, record_id string, digest string")
    found = {(r.file, r.offset, r.status) for r in warc.audit(listing(first), listing(second)).collect()}
    status = lambda p: "missing" if p not in second else "extra" if p not in first else "changed"
    assert found == {(*p, status(p)) for p in first.keys() | second.keys() if first.get(p) != second.get(p)}


def test_damage_between_records_spares_the_others():
    """Records made up for the test; the second and third lose the mark between them."""
    stored = [gzip.compress(b"WARC/1.1\r\nWARC-Record-ID: <r%d>\r\n\r\nabc" % i, mtime=0) + warc.NO_DATA for i in range(5)]
    data = bytearray(b"".join(stored))
    data[len(stored[0]) + len(stored[1]) - 1] ^= 1
    assert [name for _, _, name in warc.parse_records(bytes(data))] == ["r0", "", "r3", "r4"]
    assert list(warc.parse_records(b"")) == []
