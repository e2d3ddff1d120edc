"""Source mix, manifest and divergence audit against their laws and brute force, on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from maternis.llm import manifest_tree, source_divergence, source_mix

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, node string"
WORD = r"[^\x20\x09-\x0D]+"


def made_up_rows() -> list[tuple]:
    """Six sources of unequal size, one far larger, with nulls, empty texts, repeated rows and a long text."""
    rng = random.Random(3)
    words = "a B c é Ünder don't 中文 x1y the THE of".split()
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 40))).replace("c ", "c\n"), rng.choice(["en", "de", None]),
             rng.choice(["s1", "s1", "s1", "s1", "S2", "é", "", None]), i, "w", "n") for i in range(400)]
    odd = [(500, None, "en", "s1", None, "w", "n"), (501, "", "en", "empty", 0, "w", "n"), (502, " \n\t", "fr", "alone", 3, "w", "n"),
           (None, "no id\nhere", "en", "S2", 1, "w", "n"), (503, "the " * 30_000, "en", "long", 120_000, "w", "n")]
    return rows + odd + rows[:3] + odd[-1:]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_shares_stop_at_three_passes():
    assert source_mix.share_out([10, 100, 100], [5, 2, 1]) == [30.0, 120.0, 60.0]
    assert source_mix.share_out([0, 10], [5, 2]) == [0.0, 10.0] and source_mix.share_out([], []) == []


def test_blocks_are_dealt_once_and_evenly():
    dealt = source_mix.deal_blocks([50, 3, 0, 21], 7)
    assert len({(i, b) for i, b, _ in dealt}) == len(dealt) == 74 and dealt == source_mix.deal_blocks([50, 3, 0, 21], 7)
    assert set(Counter(shard for *_, shard in dealt).values()) <= {10, 11}


def test_mix_meets_its_targets(spark, docs, rows, tmp_path):
    found = source_mix.write_mix(docs, str(tmp_path / "mix"), shards=4).collect()
    assert len(found) == len(rows)
    sizes: Counter = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(re.findall(WORD, text or ""))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = source_mix.share_out([sizes[s] for s in names], source_mix.repeating_weights(len(names)))
    taken: Counter = Counter()
    for r in found:
        assert r["taken"] <= 3 * r["size"]
        taken[r["target"]] += r["taken"]
    assert set(taken) == set(targets)
    for target in set(targets):
        assert abs(taken[target] - target * targets.count(target)) <= 3  # equal rows give equally many words

    mixed = spark.read.parquet(str(tmp_path / "mix"))
    assert mixed.where(F.regexp_count("text", F.lit(WORD)) != F.col("words")).isEmpty()
    assert mixed.agg(F.sum("words")).first()[0] == sum(r["taken"] for r in found)
    texts = {r[0]: r[1] for r in rows}
    assert all(texts[r["doc_id"]].startswith(r["text"]) for r in mixed.select("document.doc_id", "text").collect())
    again = source_mix.write_mix(docs.repartition(5), str(tmp_path / "again"), shards=4)
    assert sorted(map(str, again.collect())) == sorted(map(str, found))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    values = (row[0], row[3], row[2], row[4], text)
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 26, 28, 82])
def test_log_positions_lead_to_the_root(leaves):
    nodes = [sha(str(i)) for i in range(leaves)]
    levels = manifest_tree.levels_above(leaves)
    log = manifest_tree.append_nodes(nodes, levels)
    assert log[-1] == root_of(nodes)
    places = [manifest_tree.log_position(level, i, leaves, levels) for level in range(levels + 1) for i in range(-(-leaves // 3 ** level))]
    assert sorted(places) == list(range(len(log)))
    for i, node in enumerate(nodes):
        assert manifest_tree.fold(node, *manifest_tree.siblings("".join(log), i, leaves, levels)) == log[-1]


@pytest.mark.parametrize("tier_levels", [2, 7])
def test_manifest_notices_every_change(docs, rows, tier_levels):
    """With few levels per builder, the same trees are built in several tiers."""
    found = manifest_tree.verify_documents(docs, F.replace("text", F.lit("\n"), F.lit("")), tier_levels).collect()
    leaves = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        leaves[row[3]].append(leaf(row, row[1]))
    roots = {s: root_of(leaves[s]) for s in sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))}
    assert {r["root"] for r in found} == {root_of(list(roots.values()))}
    expected = Counter((row[0], leaf(row, row[1]), roots[row[3]], "\n" not in (row[1] or "")) for row in rows)
    assert Counter((r["doc_id"], r["leaf"], r["subroot"], r["verified"]) for r in found) == expected


def compared(rows: list[tuple], min_documents: int) -> set[tuple]:
    """The audit, term by term."""
    counts, found_in, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        sources[lang].add(source)
        counts[lang, source].update(terms)
        found_in[lang].update(set(terms))
    result = set()
    for lang, names in sources.items():
        kept = [t for t, n in found_in[lang].items() if n >= min_documents]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        shares = {s: share(counts[lang, s]) for s in names}
        whole = share(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(-sum(apart(shares[s][t], shares[o][t]) for t in kept), o) for o in names - {s}]
            terms = [(-apart(shares[s][t], whole[t]), t) for t in kept if counts[lang, s][t] and shares[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                result |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return result


def test_divergence_equals_brute_force(docs, rows):
    found = source_divergence.compare_sources(docs).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == compared(rows, 10)


def test_shares_stay_exact_beyond_64_bits(spark):
    count, words = 4 * 10**13 + 1, 10**14 + 3
    row = spark.createDataFrame([(count, words, 7)], "n long, words long, terms long").selectExpr(source_divergence.share("n", "words")).first()
    assert row[0] == 1 + 10**9 * (count + 2) // (words + 14)


@pytest.mark.parametrize("levels", [4, 1024])
def test_block_prices_equal_single_terms(monkeypatch, levels):
    monkeypatch.setattr(source_divergence, "BLOCK_LEVELS", levels)
    shares = np.random.default_rng(5).integers(1, 9, (60, 5)) * 10**8
    assert (source_divergence.price_block(shares) == source_divergence.distance(shares[:, :, None], shares[:, None]).sum(0)).all()


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    assert source_mix.write_mix(empty, str(tmp_path / "mix")).count() == 0
    assert manifest_tree.verify_documents(empty, F.col("text")).count() == 0
    assert source_divergence.compare_sources(empty).count() == 0
