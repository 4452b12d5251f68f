"""Learnt models, judged on rows that they have not seen."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from billbook.llm import language, language_model, toxicity, word_contexts
from billbook.llm.texts import fold_of, numbered_words, whitespace_words


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_languages_of_unseen_documents(spark, sf_mid):
    documents = table(spark, sf_mid, "documents")
    model = language.train_language(documents.where(fold_of("doc_id", 3) != 1))
    unseen = documents.where((fold_of("doc_id", 3) == 1) & F.col("lang").isNotNull())
    found = language.identify_languages(unseen, model).join(unseen.select("doc_id", "lang"), "doc_id")
    right, total = found.select(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count(F.lit(1))).first()
    assert right >= 0.97 * total
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (3, "12 !?")], "doc_id long, text string")
    assert {(r.lang_pred, r.score, r.accepted) for r in language.identify_languages(odd, model).collect()} == {("und", 0.0, False)}
    assert language.keep_identified(odd, model).count() == 0


def test_toxicity_of_unseen_documents(spark, sf_mid):
    documents, labels = table(spark, sf_mid, "documents"), table(spark, sf_mid, "labels")
    model = toxicity.train_toxicity(documents, labels.where(fold_of("doc_id", 5) != 0))
    unseen = labels.where((fold_of("doc_id", 5) == 0) & F.col("toxic").isNotNull())
    rows = toxicity.score_toxicity(documents, model).join(unseen, "doc_id").select("score", "toxic").collect()
    high, low = [r.score for r in rows if r.toxic], [r.score for r in rows if not r.toxic]
    ranked = np.mean([(a > b) + (a == b) / 2 for a in high for b in low])
    assert ranked > 0.7
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert {r.predicted for r in toxicity.score_toxicity(odd, model).collect()} == {0}
    assert toxicity.fit_toxicity([]).weights == (0.0, 0.0, 0.0, 0.0)


def test_scores_of_texts(spark):
    texts = [(k, f"the cat {k % 7} Sat on the mat") for k in range(60)] + [(60, None), (61, ""), (62, "the dog é " + "x" * 3000)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    model = language_model.train_language_model(documents.where("doc_id < 50"))
    counts = Counter(w for k, t in texts if k < 50 for w in [*whitespace_words(t.encode()), b"\n"])
    size, kinds = sum(counts.values()), len(counts)
    assert (model.tokens, model.vocabulary) == (size, kinds)
    scores = []
    for frequent in (1 << 20, 3, 0):  # all counts at hand, most of them joined, and all of them joined
        rows = {r.doc_id: r for r in language_model.score_texts(documents, model, frequent_words=frequent).collect()}
        assert len(rows) == len(texts)
        for k, text in texts:
            words = [*whitespace_words((text or "").encode()), b"\n"]
            base = sum(math.log10((counts[w] + 1) / (size + kinds + 1)) for w in words)
            assert math.isclose(rows[k].base_score, base, rel_tol=1e-9) and rows[k].n_known == sum(counts[w] > 0 for w in words)
            assert rows[k].n_tokens == len(words) and -math.inf < rows[k].score < 0
        assert rows[55].score > rows[62].score
        scores.append([rows[k].score for k, _ in texts])
    assert np.allclose(scores[1:], scores[0], rtol=1e-9, atol=0)


def plain_scores(training, asked, model):
    """The model's formula, one bit at a time, from counts by the contexts themselves and not by their hashes."""

    def tokens(text):
        return [*whitespace_words(text.encode()), b"\n"]

    def code(word):
        return f"{xxhash.xxh64_intdigest(word, 42) >> 48:016b}"

    def steps(words):
        for before, word in zip([b"", *words], words, strict=False):
            for place, bit in enumerate(code(word)):
                yield word, place, bit, [(context, code(word)[:place]) for context in (0, (1, before[-2:]), (2, before))]

    lines = [tokens(text) for text in training]
    seen = Counter((context, bit) for line in lines for _, _, bit, contexts in steps(line) for context in contexts)
    counts = Counter(word for line in lines for word in line)
    discount = model.leaves.discount
    for text in asked:
        words = tokens(text)
        expected = []
        for word in words:
            alike = [n for known, n in counts.items() if code(known) == code(word)]
            spelled = min(language_model.word_log10([word], model.spelling)[0] + 16 * math.log10(2), 0)
            new = discount * (len(alike) + 1) * 10**spelled
            expected.append((counts[word] - discount if word in counts else new) / (sum(alike) + discount))
        for at, (_, place, bit, contexts) in enumerate(steps(words)):
            pairs = [(seen[c, "0"], seen[c, "1"]) for c in contexts]
            levels = [sum(zero + one > limit for limit in (0, 1, 3, 15, 255)) for zero, one in pairs[1:]]
            weights = model.following.weights[:, place * 36 + levels[0] * 6 + levels[1]]
            mixed = sum(w * math.log((one + 0.2) / (zero + 0.2)) for w, (zero, one) in zip(weights, pairs, strict=True))
            expected[at // 16] *= 1 / (1 + math.exp(-mixed if bit == "1" else mixed))
        yield sum(math.log10(0.95 * e + 0.05 * words[:k].count(words[k]) / (k + 1)) for k, e in enumerate(expected))


def test_score_equals_the_plain_formula(spark):
    training = [f"the cat {k % 7} sat on the {'mat' if k % 3 else 'red hat'}" for k in range(80)]
    asked = ["the cat 3 sat on the red hat", "hat the on", "the dog and the dog", "", "Cat cat cat"]
    model = language_model.train_language_model(spark.createDataFrame(list(enumerate(training)), "doc_id long, text string"))
    rows = language_model.score_texts(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect()
    scores = [row.score for row in sorted(rows)]
    assert np.allclose(scores, list(plain_scores(training, asked, model)), rtol=1e-4)
    assert scores[0] > 3 * scores[1]  # eight words in a familiar order, three in an unfamiliar one


def test_words_before_help_to_predict_unseen_documents(spark, sf_mid):
    documents = table(spark, sf_mid, "documents")
    model = language_model.train_language_model(documents.where(fold_of("doc_id", 7) != 2))
    rows = language_model.score_texts(documents.where(fold_of("doc_id", 7) == 2), model)
    known = rows.where("n_known >= 0.9 * n_tokens").select(F.sum("score"), F.sum("base_score")).first()
    assert known[0] > 0.95 * known[1]


def test_a_long_word_costs_its_spelling_only_where_it_is_new(spark):
    """A letter run made up for the test stands for links and encoded data."""
    long = "q7" * 750
    known = [(k, f"see {long if k % 2 else 'short'} here") for k in range(20)]
    model = language_model.train_language_model(spark.createDataFrame(known, "doc_id long, text string"))
    asked = spark.createDataFrame([(1, f"see {long} here"), (2, "see short here"), (3, "see " + "z9" * 750), (4, "see " + "z9 " * 2)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.score_texts(asked, model).collect()}
    assert abs(score[1] - score[2]) < 0.5
    assert score[3] < -300 < score[4]
    new = np.array([-1400.0, -1400.0])
    once, twice = (language_model.text_log10(new[:n], np.zeros(n, int)) for n in (1, 2))
    assert once < -1400 < -1399 > twice > once - 5


def test_every_training_text_refines_the_mixing_weights(spark):
    for text in ("one two three two one", "four five six five four", "seven eight nine eight seven"):
        model = language_model.train_language_model(spark.createDataFrame([(1, text)], "doc_id long, text string"))
        assert not np.allclose(model.following.weights, language_model.word_contexts.first_weights().T)


def test_words_of_many_texts_are_split_like_those_of_one():
    """Texts made up for the test, with white space at the ends, control characters and broken UTF-8."""
    texts = [b"", b" \t", b" A b\tc\x0bd\x0ce\rf\ng ", bytes(range(256)), "\u00c9 \u00a0 Z".encode(), b"a a", b"\xff\xfe B"]
    words, order, lengths = numbered_words(pa.array([b"left out", *texts], pa.binary())[1:])
    split = np.split(np.array(words, object)[order], np.cumsum(lengths)[:-1])
    assert [list(part) for part in split] == [whitespace_words(text) for text in texts]
    assert len(set(words)) == len(words)


def test_weights_are_learnt_from_counts_without_the_word_itself():
    zeros, ones = np.array([[5, 1, 0]], np.float32), np.array([[2, 0, 3]], np.float32)
    seen = np.stack([zeros, ones], axis=-1).reshape(1, -1)
    held, prior = word_contexts.held_out(np.ones((2, 4)), seen), word_contexts.PRIOR
    expected = [(2 + prior) / (4 + prior), (1 + prior) / (5 + prior), 1, None, None, (2 + prior) / prior]
    for found, odds in zip(held.odds[0], expected, strict=True):
        assert odds is None or np.isclose(found, math.log(odds))
    assert held.level.tolist() == [[3, 0, 2]]


def test_texts_scored_together_score_as_if_alone():
    """Lengths on both sides of the blocks in which the share of repetitions is refined."""
    rng = np.random.default_rng(1)
    lengths = np.array([1, 64, 700, 65, 3, 128])
    tokens, expected = rng.integers(0, 40, lengths.sum()), rng.uniform(-9, -1, lengths.sum())
    cuts = np.cumsum(lengths)[:-1]
    alone = [language_model.text_log10(e, t)[0] for e, t in zip(np.split(expected, cuts), np.split(tokens, cuts), strict=True)]
    assert np.allclose(language_model.text_log10(expected, tokens, lengths), alone, rtol=1e-12)


def test_a_worker_prepares_shared_counts_once():
    calls = []
    shared = language_model.Prepared(lambda counts: (calls.append(1), counts + 1)[1:], np.arange(6, dtype=np.float32).reshape(2, 3))
    assert not calls
    for _ in range(3):
        assert np.array_equal(shared.tables[0], [[1, 2, 3], [4, 5, 6]])
    assert len(calls) == 1


def test_very_unlikely_words_keep_their_probability():
    """Every bit of the code goes against log-odds of 15 or more."""
    line = word_contexts.Line(np.zeros(1, np.uint32), np.zeros((2, 1), np.uint32))
    alone = np.full((2, 1 << word_contexts.CODE_BITS), 0.0)
    alone[1] = 1e6
    seen = np.zeros((2, 2 << word_contexts.SLOT_BITS), np.float32)
    mix = word_contexts.mix_of(alone, seen, np.tile([1.0, 0.0, 0.0], (word_contexts.GATES, 1)))
    odds = round(math.log((1e6 + word_contexts.PRIOR) / word_contexts.PRIOR) * word_contexts.STEPS) / word_contexts.STEPS
    assert np.isclose(word_contexts.code_log10(line, mix)[0], -16 * odds / math.log(10), rtol=1e-5)


def test_endings_are_the_last_two_letters():
    words = [b"a", b"\n", b"the", b"\xc3\xa9", b"of"]
    assert language_model._endings(words).tolist() == [int.from_bytes(word[-2:], "big") for word in words]
