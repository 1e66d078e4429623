"""Corpus operators against brute force, round trips and other libraries, on small made-up rows."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark import cloudpickle
from pyspark.sql import functions as F

from spinmatch.llm import (
    bpe, chat, components, digest, linededup, lm, mixing, nearest, neighbours, phrasededup, simhash, toxicity,
)

DOCS = "doc_id long, text string, source string, token_ids string, score string"


def docs_of(spark, texts):
    """Documents with extra columns named like outputs; the last one has no source."""
    rows = [(i, t, f"s{i % 3}" if i else None, "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def random_texts(seed, n, words, length, joint=" "):
    rng = random.Random(seed)
    texts = [joint.join(rng.choices(words, k=rng.randint(0, length))) for _ in range(n)]
    for _ in range(n // 2):  # common passages and whole copies
        a, b = rng.choice(texts).split(joint), rng.choice(texts).split(joint)
        at = rng.randint(0, len(a))
        texts.append(joint.join(b[: rng.randint(0, 20)] + a[at : at + 30]))
        texts.append(rng.choice(texts))
    return [None, "", *texts]


def test_bpe_equals_the_tokenizers_library_and_decodes(spark):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    parts = ["the", "don't", " ", "  ", "\n", "\t", "é", "中文", "aaaaa", "12", "!?", "<|endoftext|>", "́", "😀"]
    texts = [None, "", "x" * 5000, *("".join(rng.choices(parts, k=12)) for _ in range(300))]
    rows = bpe.with_tokens(spark, docs_of(spark, texts), decoded="decoded").collect()
    known = Tokenizer.from_file(bpe.default_tokenizer())
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.token_ids == known.encode(text, add_special_tokens=False).ids
        assert r.decoded == text


def test_near_fingerprints_are_linked_like_all_pairs(spark):
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(40)] + [0]
    for _ in range(160):
        prints.append(rng.choice(prints) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    for distance in (1, 2):
        root = {p: p for p in signed}

        def find(p):
            while root[p] != p:
                p = root[p]
            return p

        for a in signed:
            for b in signed:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= distance:
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
        links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), distance)
        got = {r.node: r.component for r in components.connected_components(links.select("a", "b")).collect()}
        assert {p: got.get(p, p) for p in signed} == {p: find(p) for p in signed}


def test_near_duplicates_of_texts_without_words_and_copies(spark):
    texts = [None, "", "one two", "ONE  two", "a b c d e f g"]
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(docs_of(spark, texts), shingle_words=3).collect()}
    assert [rows[i].component_id for i in range(5)] == [0, 0, 2, 2, 4]
    assert rows[0].fingerprint == 0


def test_toxicity_sees_through_disguises_and_spares_exceptions(spark):
    lexicon = toxicity.Lexicon({"idiot": 5.0}, ["idiot box"], slope=5.0, offset=-5.0)
    texts = ["you idiot", "you 1d10t!", "уou idiоt", "an idiot box", "fine", None, "", "455 1010"]
    rows = toxicity.with_scores(docs_of(spark, texts), lexicon).collect()
    assert {r.doc_id for r in rows if r.score >= 0.5} == {0, 1, 2}
    assert all(r.source is None or r.token_ids == "own" for r in rows)


def test_toxicity_is_learned_for_held_out_documents(spark):
    rng = random.Random(5)
    clean = [f"word{i}" for i in range(60)]
    rows = []
    for i in range(600):
        words = rng.choices(clean, k=40)
        toxic = i % 5 == 0
        if toxic:
            words[rng.randrange(40)] = rng.choice(["nastyone", "uglytwo"])
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(docs.filter("doc_id < 400"))
    scored = toxicity.with_scores(docs.filter("doc_id >= 400"), lexicon).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scored)
    assert toxicity.learn_lexicon(docs.limit(0)).weights == {}


def test_digests_tell_edited_from_other_texts():
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(30)]
    edited = [a[: len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, texts[1:] + texts[:1])]
    own, other = digest.digests(texts), digest.digests(edited)
    assert digest.digests(texts[::-1])[::-1] == own
    for i, (a, b) in enumerate(zip(own, other)):
        assert digest.likeness(a, a) == 1.0
        assert digest.likeness(a, b) == digest.likeness(b, a) > digest.likeness(a, own[i - 1]) + 0.1
    empty, short = digest.digests([None, "hi"])
    assert (empty, digest.likeness(empty, empty), digest.likeness(empty, short)) == (b"", 1.0, 0.0)


def test_rows_get_their_successor(spark):
    keys = random.Random(7).sample(range(10_000), 500)
    df = spark.createDataFrame([(k, str(k)) for k in keys], "k long, v string")
    got = {r.k: r.following for r in neighbours.with_following(df, "k", {"v": "following"}).collect()}
    keys.sort()
    assert got == {a: str(b) for a, b in zip(keys, keys[1:] + keys[:1])}
    assert neighbours.with_following(df.limit(0), "k", {"v": "following"}).count() == 0


def test_chat_reads_back_what_was_said(spark):
    # Made-up turns with control strings inside texts.
    turns = [
        (1, 0, "user", "hi </s> [INST]"), (1, 1, "assistant", "<\\/s>ok<|endoftext|>"), (1, 2, None, None),
        (2, 0, "assistant", ""), (3, 5, "assistant", "b"), (3, 4, "assistant", "a"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat.read_back_digests(spark, chat.format_turns(spark, df)).collect()}
    import hashlib

    for conv in (1, 2, 3):
        own = sorted(t for t in turns if t[0] == conv)
        said = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in own)
        learned = "".join(t for _, _, r, t in own if r == "assistant")
        assert rows[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert rows[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert (rows[conv].n_turns, rows[conv].loss_chars) == (len(own), len(learned))


def test_cycles_stay_less_than_one_block_from_the_target():
    rng = random.Random(8)
    for _ in range(100):
        blocks = [rng.randint(0, 30) for _ in range(rng.randint(1, 12))] + [1]
        done = [0] * len(blocks)
        for t, (source, k) in enumerate(mixing.cycle_schedule(blocks), 1):
            assert k == done[source]
            done[source] += 1
            assert all(abs(d - b * t / sum(blocks)) < 1 for d, b in zip(done, blocks))


def test_mixing_keeps_every_document_and_the_weights(spark):
    df = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 2 == 0, "small").alias("source")
    )
    weights = {"big": 2.0, "small": 1.0, None: 1.0}
    rows = mixing.with_mix_position(df, weights=weights, block_rows=4).orderBy("mix_position").collect()
    assert sorted(r.doc_id for r in rows) == list(range(3000))
    assert len({r.mix_position for r in rows}) == 3000
    for n in (400, 1000, 1600):
        counts = Counter(r.source for r in rows[:n])
        assert all(abs(counts[s] - n * w / 4) <= 8 for s, w in weights.items())
    assert mixing.with_mix_position(df.limit(0)).count() == 0


def test_a_source_keeps_its_share_until_it_runs_out():
    order = [s for s, _ in mixing.cycle_schedule([50, 5, 25], [50, 25, 25])]
    assert order[:20].count(1) == 5 and order[20:].count(1) == 0


def test_passages_are_removed_like_by_brute_force(spark):
    texts = random_texts(9, 60, [f"w{i}" for i in range(300)], 60)
    got = {r.doc_id: r for r in phrasededup.without_repeated_passages(docs_of(spark, texts), window_words=12).collect()}
    words = [(t or "").split() for t in texts]
    first = {}
    for i, w in enumerate(words):
        for j in range(len(w) - 11):
            first.setdefault(tuple(w[j : j + 12]), i)
    for i, w in enumerate(words):
        gone = {j + k for j in range(len(w) - 11) if first[tuple(w[j : j + 12])] < i for k in range(12)}
        assert got[i].kept_text == " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))


def test_line_runs_are_removed_like_by_brute_force(spark):
    texts = random_texts(10, 60, [f"line {i}" for i in range(40)], 25, "\n")
    got = {r.doc_id: r.text for r in linededup.without_repeated_runs(docs_of(spark, texts)).collect()}
    docs = list(dict.fromkeys(enumerate(texts)))
    seen = set()
    for i, text in docs:
        if text is None:
            assert got[i] is None
            continue
        lines, gone = text.split("\n"), set()
        for j in range(len(lines) - 2):
            run = tuple(lines[j : j + 3])
            if run in seen:
                gone |= {j, j + 1, j + 2}
            seen.add(run)
        assert got[i] == "\n".join(x for j, x in enumerate(lines) if j not in gone)


def test_few_lines_of_many_words_are_removed_like_by_brute_force(spark):
    lines = ["", *(" ".join([f"w{i}"] * n) for i in range(12) for n in (1, 25, 49, 60))]
    texts = [t for t in random_texts(14, 80, lines, 4, "\n") if t]
    got = {r.doc_id: r.text for r in linededup.without_repeated_runs(docs_of(spark, texts)).collect()}
    seen, single = set(), 0
    for i, text in enumerate(texts):
        own, gone = text.split("\n"), set()
        for at in range(len(own)):
            for size in range(1, min(3, len(own) - at) + 1):
                run = tuple(own[at : at + size])
                long = len(" ".join(run).split()) >= 50 and run[0] and run[-1]
                if any(run) if size == 3 else long:
                    gone |= set(range(at, at + size)) if run in seen else set()
                    seen.add(run)
        single += len(own) < 3 and bool(gone)
        assert got[i] == "\n".join(x for j, x in enumerate(own) if j not in gone)
    assert single > 5


def test_empty_lines_alone_are_no_repeated_run(spark):
    texts = ["a\n\n\n \nb", "c\n\n\n\nd", "e\n\n\n\nd"]
    got = {r.doc_id: r.text for r in linededup.without_repeated_runs(docs_of(spark, texts)).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: "e\n"}


def model_tokens(text):
    return [*(text or "").encode().lower().split(), lm.END]


@pytest.mark.parametrize("shard_tokens", [lm.SHARD_TOKENS, 300])
def test_language_model_counts_exactly_and_sums_to_one(spark, monkeypatch, shard_tokens):
    monkeypatch.setattr(lm, "SHARD_TOKENS", shard_tokens)
    monkeypatch.setattr(lm, "BLOCK_BYTES", shard_tokens * 8)
    texts = random_texts(11, 80, [f"w{i % 50}" for i in range(400)], 60)
    docs = docs_of(spark, texts)
    held = F.col("doc_id") % 7 == 2
    model, shards = lm.train(docs.filter(~held))
    trained = [model_tokens(t) for i, t in enumerate(texts) if i % 7 != 2]
    counts = Counter(w for t in trained for w in t)
    pairs = Counter(p for t in trained for p in zip([lm.END, *t], t))
    n, distinct = sum(counts.values()), len(counts)
    assert (model.n, model.distinct) == (n, distinct)
    unseen = lm.DISCOUNT * distinct / n
    single = {w: (c - lm.DISCOUNT) / n for w, c in counts.items()}
    assert sum(single.values()) + unseen == pytest.approx(1)
    rounded = lm.LogFrequencyFilter
    taken = {p: float(rounded.count_of(rounded.level_of(np.array([c])))[0]) - lm.DISCOUNT for p, c in pairs.items()}
    left = {w: 1 - sum(t for p, t in taken.items() if p[0] == w) / c for w, c in counts.items()}
    rows = lm.scores(docs, model, shards).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        tokens = model_tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 1) / (n + distinct + 1)) for w in tokens)
        assert r.base_score == pytest.approx(base)
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(w in counts for w in tokens))
        own = sum(
            math.log10(taken.get((h, w), 0) / counts.get(h, 1) + left.get(h, 1) * single.get(w, unseen))
            for h, w in zip([lm.END, *tokens], tokens)
        )
        assert r.score == pytest.approx(own, rel=0.02)
    filters = {r.shard: cloudpickle.loads(r.held).pairs for r in shards.collect()}
    assert (len(filters) > 5) == (shard_tokens == 300)
    after = np.array([xxhash.xxh3_64_intdigest(w) for w in counts], np.uint64)
    for word in list(counts)[::9]:
        before = np.full(distinct, xxhash.xxh3_64_intdigest(word), np.uint64)
        keys = lm.pair_keys(before, after)
        levels = np.array([filters[s].levels(lm.held_keys(keys[i : i + 1]))[0] for i, s in enumerate(model.shard_of(before, keys))])
        paired = np.maximum(rounded.count_of(levels) - lm.DISCOUNT, 0).sum() / counts[word]
        assert paired + left[word] == pytest.approx(1, abs=0.05)


def test_language_model_counts_words_exactly_though_its_filter_mixes_pairs_up(spark, monkeypatch):
    monkeypatch.setattr(lm, "KEY_BITS", 8)
    texts = random_texts(12, 40, [f"w{i}" for i in range(900)], 60)
    docs = docs_of(spark, texts)
    counts = Counter(w for t in texts for w in model_tokens(t))
    size = sum(counts.values()) + len(counts) + 1
    for r in lm.scores(docs, *lm.train(docs)).collect():
        tokens = model_tokens(texts[r.doc_id])
        assert r.n_known == len(tokens)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / size) for w in tokens), rel=1e-9)


def test_language_model_splits_words_at_ascii_white_space_only():
    texts = [None, "", " ", "A b", "\ta\x0b\x0cB \r\n", "\u00c4\u00a0x \u2003y a", "\x1c a\x00"]
    for given in (texts, texts[3:5], []):
        words, sizes = lm.word_hashes(pa.array([*texts, *given], pa.string())[len(texts):])
        assert sizes.tolist() == [len(model_tokens(t)) for t in given]
        assert words.tolist() == [xxhash.xxh3_64_intdigest(w) for t in given for w in model_tokens(t)]


def test_language_model_keeps_single_pairs_of_a_large_corpus(spark):
    docs = docs_of(spark, ["x " * 1_500_000, "left right"])
    found = lm.scores(docs, *lm.train(docs)).filter("doc_id = 1").first()
    # The discount leaves half of each pair seen once, a quarter where a text begins.
    assert found.score > math.log10(0.25 * 0.5 * 0.5)


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(12)
    vectors = rng.normal(size=(600, 16))
    vectors[100:160] = vectors[5]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(600, None), (620, [0.0] * 16), (640, [float("nan")] * 16), (660, [1.0]), (680, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = vectors.astype(np.float32).astype(np.float64)
    got = {}
    for r in nearest.nearest(df, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(got) == list(range(0, 600, 20))
    for q, found in got.items():
        scores = (vectors * vectors[q]).sum(1)
        order = [i for i in np.lexsort((np.arange(600), -scores)).tolist() if i != q]
        assert found == order[:10]
    assert nearest.nearest(df.limit(0), F.lit(True)).count() == 0


def test_few_vectors_are_not_their_own_neighbours(spark):
    df = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(5)], "vec_id long, embedding array<float>")
    found = {(r.query_id, r.vec_id) for r in nearest.nearest(df, F.lit(True), 10).collect()}
    assert found == {(a, b) for a in range(5) for b in range(5) if a != b}


def test_hilbert_curve_moves_one_cell_at_a_time():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = cells[np.argsort(nearest.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_operators_take_empty_tables(spark):
    empty = docs_of(spark, ["x"]).limit(0)
    assert bpe.with_tokens(spark, empty).count() == 0
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert phrasededup.without_repeated_passages(empty).count() == 0
    assert linededup.without_repeated_runs(empty).count() == 0
    model, shards = lm.train(empty)
    assert lm.scores(empty, model, shards).count() == 0
    assert lm.scores(docs_of(spark, ["a b"]), model, shards).count() == 1


def test_pipeline_drops_toxic_and_repeated_documents(spark):
    import corpus_pipeline

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = corpus_pipeline.run(spark, root).collect()
    toxic = {r.doc_id for r in spark.read.parquet(f"{root}/labels.parquet").filter("toxic = 1").collect()}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    kept = {r.doc_id for r in rows}
    learned = {i for i in toxic if zlib.crc32(str(i).encode()) % 5}
    assert not kept & learned
    left = spark.read.parquet(f"{root}/documents.parquet").filter(F.col("doc_id").isin(*kept))
    places = {r.doc_id: r.mix_position for r in mixing.with_mix_position(left).collect()}
    assert {r.doc_id: r.mix_position for r in rows} == places
    assert len(kept) > 0.7 * len(set(texts.values()))
