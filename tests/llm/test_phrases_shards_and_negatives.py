import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from billbook.llm import collocations, hard_negatives, queries, sharding

DOCUMENTS = "doc_id long, text string, lang string, source string, n long, rank int, w1 string, shard int, size string"


def documents(spark, rows):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, -1, -1, "x", -1, "x") for row in rows], DOCUMENTS)


def plain_phrases(rows, min_count, top):
    counts, words = {}, Counter()
    for text, lang in rows:
        seen = counts.setdefault(lang or "und", Counter())
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            run = [w for w in re.split("[ \t]+", piece) if w]
            words[lang or "und"] += len(run)
            seen.update(tuple(run[i : i + k]) for k in (1, 2, 3) for i in range(len(run) - k + 1))
    found = []
    for lang, seen in counts.items():
        frequent = {p: n for p, n in seen.items() if len(p) > 1 and n >= min_count}
        covered = {q for p, n in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * n >= 50 * frequent[q]}
        scored = []
        for p, n in frequent.items():
            if p not in covered:
                score, k = min((1_000_000 * n * n // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -n, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, n, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -n, left, right, words[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("words_at_once", [7, 1_000_000])
def test_phrases_equal_those_counted_one_by_one(spark, monkeypatch, words_at_once):
    monkeypatch.setattr(collocations, "WORDS_AT_ONCE", words_at_once)
    random.seed(3)
    vocabulary = ["a", "B", "b", "new", "york", "city", "é", "\x00", "x-1", "of", "the"]
    marks = [" ", "  ", "\t", ". ", ",", "\n", "\x0b", " the new ", " new york city "]
    texts = ["".join(w + random.choice(marks) for w in random.choices(vocabulary, k=80)) for _ in range(30)]
    rows = [(k, t, random.choice(["en", "de", None]), None) for k, t in enumerate([*texts, texts[0], None, "", " . ", "one"])]
    found = collocations.mine_phrases(documents(spark, rows), min_count=3, top=40).collect()
    assert sorted(map(tuple, found)) == plain_phrases([(t, lang) for _, t, lang, _ in rows], 3, 40)


def test_scores_of_phrases_are_exact_beyond_64_bits(spark):
    counts = spark.createDataFrame([(999_999_999_989, 999_999_999_999, 1_000_000_000_039)], "a long, l long, r long")
    a, left, right = counts.first()
    assert counts.select(collocations._score("a", "l", "r")).first()[0] == 1_000_000 * a * a // (left * right)


def test_shards_are_equal_in_size_and_hold_every_document_once(spark):
    random.seed(5)
    rows = [(k, "é" * random.randint(0, 300), random.choice(["en", "de"]), f"s{k % 3}") for k in range(900)]
    rows += [(k, "copy" * 20, "en", "hot") for k in range(900, 1500)]
    rows += [(7, rows[7][1], "en", "hot"), (None, None, None, None), (None, "", None, None)]
    for shards in (1, 5, 8):
        found = sharding.shard_documents(documents(spark, rows), shards=shards).collect()
        assert Counter((r.doc_id, r.size) for r in found) == Counter((i, len((t or "").encode()) + 1) for i, t, *_ in rows)
        sizes, slots = Counter(), {}
        for r in found:
            sizes[r.shard] += r.size
            slots.setdefault(r.shard, []).append((r.slot, r.doc_id or -1))
        assert sorted(sizes) == list(range(shards))
        assert max(sizes.values()) - min(sizes.values()) <= 4 * max(r.size for r in found)
        for held in slots.values():
            assert sorted(slot for slot, _ in held) == list(range(len(held)))
            assert [i for _, i in sorted(held)] == sorted(i for _, i in held)


def test_a_cut_goes_through_the_widest_dimension(spark):
    rows = [(k, "text", None, None) for k in range(64)]
    near, far = F.col("doc_id") % 2 * 0.1, F.col("doc_id") % 4 >= 2
    found = sharding.shard_documents(documents(spark, rows), dimensions=[near, far], shards=2).collect()
    assert {(r.doc_id % 4 >= 2, r.shard) for r in found} == {(False, 0), (True, 1)}


def test_target_size_gives_the_number_of_shards(spark):
    found = sharding.shard_documents(documents(spark, [(k, "x" * 99, None, None) for k in range(10)]), target_bytes=250)
    assert found.select("shard").distinct().count() == 4


def plain_negatives(rows):
    valid = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            valid[i] = (label, [math.floor(256 * x) for x in vector])

    def score(a, b):
        return sum(x * y for x, y in zip(valid[a][1], valid[b][1], strict=False))

    found = []
    for a in valid:
        if a % 5 == 0:
            others = sorted((b for b in valid if b != a), key=lambda b: (-score(a, b), b))
            for p in [b for b in others if valid[b][0] == valid[a][0]][:5]:
                high = score(a, p)
                fitting = [b for b in others if valid[b][0] != valid[a][0] and 50 * high <= 100 * score(a, b) <= 95 * high]
                found += [(a, p, rank, b, high, score(a, b)) for rank, b in enumerate(fitting[:3], 1)]
    return sorted(found)


EMBEDDINGS = "vec_id long, label int, embedding array<double>, id string, part string, asked int, score string"


def mined(spark, rows):
    table = spark.createDataFrame([(*row, "x", "x", -1, "x") for row in rows], EMBEDDINGS)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0)
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("tree_rows", [40, 1024])
def test_hard_negatives_equal_those_of_all_pairs(spark, monkeypatch, tree_rows):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree_rows)
    random.seed(7)
    centres = [[random.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = [(k, random.randrange(3), [x + random.gauss(0, 0.2) for x in random.choice(centres)]) for k in range(300)]
    rows += [(k, 1, rows[1][2]) for k in range(300, 340)]  # many ties
    rows += [(340, 0, [0.0] * 6), (345, 1, [1.0, 2.0]), (350, 2, []), (355, None, [1.0] * 6), (360, 1, None)]
    rows += [(365, 1, [1.0, None]), (370, 1, [math.nan]), (375, 1, [math.inf]), (None, 1, [1.0] * 6), rows[0], rows[3], rows[5]]
    assert mined(spark, rows) == plain_negatives(rows)


def test_hard_negatives_of_huge_components_do_not_fail(spark):
    assert mined(spark, [(0, 1, [1e308]), (1, 1, [1e308]), (2, 2, [1.0])]) == []


def test_every_point_of_a_node_is_within_its_radius():
    rng = np.random.default_rng(1)
    points = hard_negatives.of_equal_length(np.concatenate([rng.normal(size=(300, 4)), np.zeros((40, 4))]))
    assert np.allclose(np.linalg.norm(points, axis=1), np.linalg.norm(points, axis=1)[0])

    def rows_of(node):
        for centre, radius, below in zip(node.centres, node.radii, node.below, strict=True):
            held = list(rows_of(below))
            assert centre in held
            assert np.linalg.norm(points[held] - points[centre], axis=1).max() <= radius + 1e-12
            yield from held
        yield from node.rows

    assert sorted(rows_of(hard_negatives.grow_tree(points, np.arange(340)))) == list(range(340))


def test_empty_tables_give_no_rows(spark):
    none = documents(spark, [])
    assert collocations.mine_phrases(none).collect() == []
    assert sharding.shard_documents(none).collect() == []
    assert mined(spark, []) == []


def test_queries_return_their_columns(spark, odd_dir):
    found = queries.collocated_phrases(spark, odd_dir)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    table = spark.read.parquet(f"{odd_dir}/documents.parquet").select("text", "lang").collect()
    assert sorted(map(tuple, found.collect())) == plain_phrases(table, 10, 2000)
    found = queries.sharded_documents(spark, odd_dir)
    assert found.dtypes == [
        ("doc_id", "bigint"), ("size", "bigint"), ("text_crc32", "bigint"), ("law", "string"), ("shard", "int"),
        ("slot", "bigint"), ("grown_shard", "int"),
    ]
    found = queries.mined_hard_negatives(spark, odd_dir)
    assert [name for name, _ in found.dtypes] == [
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score",
    ]
    ranks = [len(list(g)) for _, g in itertools.groupby(sorted((r.anchor_id, r.positive_id) for r in found.collect()))]
    assert ranks and max(ranks) == 3
