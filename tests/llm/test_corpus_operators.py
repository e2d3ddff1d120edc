"""Corpus operators against brute force, the tokenizer library, or exact round trips, on small made-up rows."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from maternis.llm import bpe, byte_shards, decontamination, line_dedup, piecewise_hash, quality, simhash_groups, \
    substring_dedup, token_counts, warc_archive

WORDS = "the of river stone Maré über naïve 12 mañana light house, green. slow don't we'll bird! 中文 Σίσυφος x".split()
SCHEMA = "doc_id long, text string, n_tokens int, shard string, bits double, document string"
ITEM = " ".join(f"item{i} word" for i in range(12))


def sentence(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Texts with copies, near copies, shared lines and passages, repeated rows, nulls, and a long one."""
    shared = "A line that many pages repeat, word for word."
    long_text = sentence(7, 6000)
    texts = [sentence(i, 20 + i) for i in range(12)]
    texts += [f"{sentence(50 + i, 30)}\n  {shared.upper() if i % 2 else shared}\t\n{sentence(60 + i, 5)}" for i in range(5)]
    texts += [texts[0], texts[1] + " more", long_text, sentence(8, 40) + long_text[500:900] + sentence(9, 40), "ab " * 200]
    texts += [f"before {ITEM} after", "", " \n\t\n", "one", "<|endoftext|> in a text", "\U0001F600 é́ \x85", ITEM.upper()]
    rows: list[tuple[int | None, str | None]] = list(enumerate(texts))
    return [*rows, (900, None), (901, texts[2]), (902, texts[2])]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts in a table whose other columns have the names of results."""
    return spark.createDataFrame([(i, t, 1, "s", 0.5, "d") for i, t in texts], SCHEMA).repartition(3).cache()


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_token_counts_equal_the_library(docs, texts):
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"])
             for r in token_counts.count_tokens(docs, tokenizer_path("word_bpe_49k.json"), limit=100).collect()}
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    assert found == {i: (len((t or "").encode()), count(t or ""), count(t or "") > 100) for i, t in texts}


def test_bpe_equals_the_library_and_decodes_exactly(docs, texts):
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    found = {r["doc_id"]: r for r in bpe.encode_and_decode(docs, tokenizer_path("byte_bpe_50k.json"), keep_ids=True).collect()}
    for i, t in texts:
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == ids and found[i]["n_tokens"] == len(ids)
        assert found[i]["ids_sha256"] == sha(found[i]["ids"]) and found[i]["decoded_sha256"] == sha(t or "")


def test_fingerprints_follow_the_order_of_documents(docs, texts):
    ordered = sorted(((i, t or "") for i, t in texts), reverse=True)
    found = {r["doc_id"]: r for r in piecewise_hash.fingerprint_against_next(docs).collect()}
    assert len(found) == len(ordered)
    for (i, t), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        assert found[i]["edited_sha256"] == sha(piecewise_hash.edited(t, following))
        assert found[i]["fingerprint"] == piecewise_hash.fingerprint(t.encode())
        assert 0 <= found[i]["near_next"] <= 1
    assert found[902]["near_next"] == 1.0  # the same text
    assert found[5]["near_edited"] > 0.3 > found[5]["near_next"]


def test_signatures_are_compared_by_edit_distance():
    def common(a: str, b: str) -> int:
        row = [0] * (len(b) + 1)
        for x in a:
            before = 0
            for j, y in enumerate(b):
                before, row[j + 1] = row[j + 1], before + 1 if x == y else max(row[j], row[j + 1])
        return row[-1]

    rng = random.Random(3)
    for _ in range(50):
        a = "".join(rng.choices("ABCD", k=rng.randint(8, 64)))
        b = (a[:rng.randint(7, 40)] + "".join(rng.choices("ABCD", k=20)))[:64]
        assert piecewise_hash.similarities([a], [b])[0] == pytest.approx(2 * common(a, b) / (len(a) + len(b)))


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rows = [(i, "same text" * 5 if i % 3 == 0 else sentence(i, i % 40)) for i in range(3000)]
    found = byte_shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=7).collect()
    shards = defaultdict(list)
    for r in found:
        shards[r["shard"]].append(r)
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert len(found) == 3000 and sorted(shards) == list(range(7)) and max(sizes) - min(sizes) < 1000
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in shards.values())


def test_copies_of_a_text_share_a_shard_unless_they_fill_several(spark):
    rows = [(i, sentence(i % 2500, 10 + i % 30)) for i in range(5000)] + [(9000 + i, "copied " * 20) for i in range(2500)]
    rows += [(None, None), (None, None), (1, "")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, shard int").repartition(5)
    found = byte_shards.assign_shards(docs, shards=6).collect()
    crc = lambda text: zlib.crc32((text or "").encode())
    size = lambda text: len((text or "").encode()) + 8
    assert sorted(map(str, ((r["doc_id"], r["size"], r["text_crc32"]) for r in found))) == sorted(
        str((i, size(t), crc(t))) for i, t in rows)
    homes, sizes, slots = defaultdict(set), defaultdict(int), defaultdict(list)
    for r in found:
        homes[r["text_crc32"]].add(r["shard"])
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert {c for c, where in homes.items() if len(where) > 1} <= {crc("copied " * 20)}
    assert max(sizes.values()) - min(sizes.values()) < 0.07 * sum(sizes.values()) / 6
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_lines_in_many_documents_stay_only_in_the_last(docs, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\v\f\r").translate(lower)
    holders = defaultdict(set)
    for i, t in texts:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    stays = lambda i, line: len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == i
    found = {r["document"]["doc_id"]: (r["text"], r["n_dropped"]) for r in line_dedup.deduplicate_lines(docs).collect()}
    for i, t in texts:
        lines = (t or "").split("\n")
        kept = [line for line in lines if stays(i, line)]
        assert found[i] == ("\n".join(kept), len(lines) - len(kept))


@pytest.mark.parametrize("slice_size", [substring_dedup.SLICE, 1])
def test_repeated_substrings_equal_brute_force(docs, texts, slice_size, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SLICE", slice_size)
    data = [(i, (t or "").encode()) for i, t in texts]
    windows = Counter(b[p:p + 200] for _, b in data for p in range(len(b) - 199))
    found = {r["document"]["doc_id"]: r for r in substring_dedup.remove_repeated_substrings(docs).collect()}
    for i, b in data:
        covered = np.zeros(len(b), bool)
        for p in range(len(b) - 199):
            if windows[b[p:p + 200]] > 1:
                covered[p:p + 200] = True
        assert bytes(found[i]["kept"]) == np.frombuffer(b, np.uint8)[~covered].tobytes()
        assert found[i]["n_spans"] == (np.diff(covered.astype(int), prepend=0) == 1).sum()


def test_pairs_of_suffixes_are_compared_without_sorting(monkeypatch):
    rng, before, compared = random.Random(8), substring_dedup.SuffixSorter.before, []
    monkeypatch.setattr(substring_dedup.SuffixSorter, "before", lambda self, a, b, or_same: compared.append(len(a)) or before(self, a, b, or_same))
    data = np.frombuffer(bytes(rng.choice(b"ab") for _ in range(3000)), np.uint8)  # made up, so that short strings repeat often
    for groups in (np.repeat(np.arange(1450), 2), np.sort(np.array([rng.randrange(900) for _ in range(2900)]))):
        assert not compared
        starts = np.array(rng.sample(range(2900), 2900))
        string = lambda i: (groups[i], data[starts[i]:starts[i] + 6].tobytes())
        seen = Counter(map(string, range(2900)))
        found = substring_dedup.SuffixSorter(data, 6).repeated(starts, groups)
        assert found.tolist() == sorted(starts[i] for i in range(2900) if seen[string(i)] > 1)
    assert compared


def test_groups_connect_all_fingerprints_within_the_distance(docs, texts):
    bits = {i: simhash_groups.simhash(t or "") & 2**64 - 1 for i, t in texts}
    group = {i: i for i in bits}
    for _ in bits:  # as many passes as a chain could need
        group = {i: min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 4) for i in bits}
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_groups.near_duplicate_groups(docs).collect()}
    assert found == {i: (f"{bits[i]:016x}", group[i]) for i in bits}


def test_probes_find_every_close_pair(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(300)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for v in values]
    prints = spark.createDataFrame([(simhash_groups.signed(v),) for v in values], "bits long")
    found = {frozenset((r["a"], r["b"])) for r in simhash_groups.near_links(prints, 4).collect()}
    assert all(frozenset(map(simhash_groups.signed, pair)) in found for pair in zip(values[:300], values[300:]))


def test_one_row_of_each_group_stays(spark):
    near, other, lone = sentence(1, 400), sentence(2, 400), sentence(3, 400)
    rows = [(5, near, "en"), (5, near, "en"), (5, near + " end", "en"), (4, near, None), (4, near, "en"),  # one group
            (5, other, "en"), (None, other, "en"),  # a group that shares an id with the first
            (None, lone, "en"), (None, sentence(4, 400), None), (None, sentence(4, 400), None), (5, sentence(5, 400), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 5 and set(kept) - {rows[3], rows[4]} == {rows[5], rows[7], rows[8], rows[10]}


def test_a_shortened_benchmark_item_is_found(spark):
    words = [f"term{i}" for i in range(24)]  # 20 shingles; the first 21 words have 17 of them
    docs = spark.createDataFrame([(1, " ".join(words[:21])), (2, " ".join(words[:19])), (3, " ".join(words[3:]))], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = {r["doc_id"]: r["similarity"] for r in decontamination.contaminated_windows(docs, items).collect()}
    assert found == {1: 17 / 20, 3: 17 / 20}
    assert [r["doc_id"] for r in decontamination.remove_contaminated(docs, items).collect()] == [2]


def test_short_benchmark_items_are_found_inside_sentences(spark):
    texts = ["a Red, green blue car", "red green blue", "green blue red", "yes it is", "yes", "red green", "Red green blue; red green blue"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "red green blue"), (2, "yes"), (3, "it is"), (4, "blue car park")], "item_id long, text string")
    found = [(r["doc_id"], r["item_id"], r["similarity"], r["first_shingle"]) for r in decontamination.contaminated_windows(docs, items).collect()]
    assert sorted(found) == [(0, 1, 1.0, 1), (1, 1, 1.0, 0), (3, 3, 1.0, 1), (4, 2, 1.0, 0), (6, 1, 1.0, 0)]


def test_benchmark_items_are_found_and_clean_text_stays(spark, docs, texts):
    items = spark.createDataFrame([(1, ITEM), (2, "never seen in any of these texts at all"), (3, None), (4, "")], "item_id long, text string")
    hits = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated_windows(docs, items).collect()}
    assert hits == {(i, 1) for i, t in texts if ITEM in (t or "").lower()}
    kept = decontamination.remove_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == len(texts) - len(hits)


def test_archives_return_every_page(spark):
    page = "<p>" + "word " * 300
    pages = [(1, "http://a.example.com/x?q=1", page), (2, "http://b.example.com:80/", page + "é"), (3, "http://[bad", page), (4, None, None),
             (5, "http://a.example.com/x?q=1", "\r\n\r\nshort"), (6, "http://a.example.com/x?q=1", "\r\n\r\nshort"), (-7, "x\r\ny", page)]
    found = {r["page_id"]: r for r in warc_archive.archive_and_read_back(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert len(found) == len(pages)
    for i, _, html in pages:
        data = (html or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert found[i]["refers_to"] == (3 if i in (1, -7) else None)
        assert found[i]["record_type"] == ("revisit" if i in (1, -7) else "response")


def test_quality_is_learnt_from_positives_and_unlabelled_text():
    clean = [sentence(i, 60) for i in range(300)]
    junk = [" ".join(f"{w}%%%" for w in sentence(i, 60).split()) for i in range(300)]
    describe = lambda some: np.array([quality.describe(t) for t in some])
    model = quality.fit(describe(clean[:100]), describe(clean[100:200] + junk[:100]), prior=0.5)
    assert (model.scores(describe(clean[200:])) >= 0.3).mean() > 0.95 and (model.scores(describe(junk[100:])) < 0.3).mean() > 0.95


def test_quality_scores_odd_rows(spark, docs, texts):
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    scored = quality.score_quality(docs, quality.train(docs, labels)).collect()
    assert len(scored) == len(texts) and all(0 <= r["score"] <= 1 for r in scored)


def test_repeated_rows_and_null_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e g"), (None, None), (2, None)]
    odd = spark.createDataFrame(rows, "doc_id long, text string")
    for result in (token_counts.count_tokens(odd, tokenizer_path("word_bpe_49k.json")), byte_shards.assign_shards(odd, 3),
                   piecewise_hash.fingerprint_against_next(odd), line_dedup.deduplicate_lines(odd),
                   substring_dedup.remove_repeated_substrings(odd), simhash_groups.near_duplicate_groups(odd)):
        assert result.count() == len(rows)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    model = quality.train(empty, spark.createDataFrame([], "doc_id long, quality int"))
    for result in (token_counts.count_tokens(empty, tokenizer_path("word_bpe_49k.json")), byte_shards.assign_shards(empty),
                   bpe.encode_and_decode(empty, tokenizer_path("byte_bpe_50k.json")), piecewise_hash.fingerprint_against_next(empty),
                   line_dedup.deduplicate_lines(empty), substring_dedup.remove_repeated_substrings(empty),
                   simhash_groups.near_duplicate_groups(empty), decontamination.contaminated_windows(empty, items),
                   quality.score_quality(empty, model),
                   warc_archive.archive_and_read_back(spark.createDataFrame([], "page_id long, url string, html string"))):
        assert result.count() == 0
