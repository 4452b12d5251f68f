import itertools
import random

import pytest
import xxhash

from billbook.llm import packing, simhash
from billbook.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, bits string, root long"


def documents(spark, texts):
    """Rows with two further columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, None, "x", -1) for k, t in texts], SCHEMA)


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(ids, values, radius):
    names = {k: k for k in ids}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(ids, 2):
            if (values[a] ^ values[b]).bit_count() <= radius and names[a] != names[b]:
                names[a] = names[b] = min(names[a], names[b])
                changed = True
    return names


def test_groups_equal_those_of_all_pairs(spark):
    random.seed(2)
    words = [f"w{k}" for k in range(30)]
    base = [" ".join(random.choices(words, k=60)) for _ in range(12)]
    texts = [*base, *[t.replace(" w1 ", " W1 ") for t in base[:4]], *[t + " end" for t in base[:8]], None, "", " \t", "one", "One two"]
    rows = list(enumerate(texts))
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(spark, rows)).collect()}
    prints = {k: plain_fingerprint(t) for k, t in rows}
    assert {k: int(r.fingerprint, 16) for k, r in found.items()} == prints
    assert {k: r.component_id for k, r in found.items()} == groups_of(list(prints), prints, 3)


@pytest.mark.parametrize("shard_size", [4, 1000])
def test_links_join_all_close_fingerprints_in_split_shards_too(spark, shard_size):
    random.seed(4)
    centre = random.getrandbits(64)
    values = {centre ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 4))) for _ in range(60)}
    values |= {random.getrandbits(64) for _ in range(60)}
    signed = {simhash._signed(v): v for v in values}
    table = spark.createDataFrame([(v,) for v in signed], "bits long")
    links = connected_components(simhash.fingerprint_links(table, 3, shard_size), "a", "b").collect()
    found = {v: v for v in signed} | {r.node: r.root for r in links}
    expected = groups_of(list(signed), signed, 3)
    assert {v: found[v] for v in signed} == expected


def test_one_document_of_each_group_stays(spark):
    texts = [(5, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (7, "other words that are not alike at all"), (8, None)]
    kept = simhash.keep_one_of_each_group(documents(spark, texts))
    assert kept.columns == ["doc_id", "text", "lang", "bits", "root"]
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 8]
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


def test_each_group_keeps_a_document_whatever_its_ids(spark):
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(20)) for name in "abcd")
    texts = [(1, a), (1, b), (2, b), (None, c), (None, c), (None, d), (3, d), (None, a + " z"), (4, None), (4, "")]
    kept = [(r.doc_id, r.text or "") for r in simhash.keep_one_of_each_group(documents(spark, texts)).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (1, b), (None, c), (3, d), (4, "")] + [(None, a + " z")] * (not close(a, a + " z")), key=str)


def close(a, b):
    return (plain_fingerprint(a) ^ plain_fingerprint(b)).bit_count() <= 3


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(300, 301)], "a long, b long")
    found = {r.node: r.root for r in connected_components(chain, "a", "b").collect()}
    assert found == {k: 0 for k in range(201)} | {300: 300, 301: 300}


def test_boundaries_waste_least():
    random.seed(1)
    for _ in range(200):
        counts = {random.randint(1, 30): random.randint(1, 9) for _ in range(random.randint(1, 8))}
        buckets = random.randint(1, 4)

        def waste(bounds, counts=counts):
            return sum(n * (min((b for b in bounds if b >= size), default=10**9) - size) for size, n in counts.items())

        best = packing.best_boundaries(counts, buckets)
        choices = itertools.combinations(sorted(counts), min(buckets, len(counts)))
        assert len(best) <= buckets and waste(best) == min(map(waste, choices))
    assert packing.best_boundaries({}) == []


def test_every_token_is_packed_once_and_batches_keep_the_budget(spark):
    texts = [(k, " ".join(["w"] * (k * 7 % 50))) for k in range(80)] + [(80, None), (81, ""), (81, "")]
    rows = packing.pack_documents(documents(spark, texts), buckets=3, batch_tokens=64, max_sequence_tokens=20).collect()
    tokens, batches = {}, {}
    for r in rows:
        assert 1 <= r.n_tokens <= r.padded_tokens <= 20 and r.first_token == 20 * r.part
        tokens[r.doc_id] = tokens.get(r.doc_id, 0) + r.n_tokens
        batches.setdefault((r.padded_tokens, r.batch), []).append(r)
    assert tokens == {k: k * 7 % 50 + 1 for k in range(80)} | {80: 1, 81: 2}
    assert all(len(b) * size <= 64 for (size, _), b in batches.items()) and len({size for size, _ in batches}) <= 3
    assert packing.pack_documents(documents(spark, [])).count() == 0
