"""Quality rules, near copies, mixing, tokens, toxicity and the pipeline."""

import os
import random
import re
from collections import Counter

import brute
import numpy as np
import pytest
import xxhash
from conftest import FILLER
from emberline.llm import bpe, components, mixing, quality, simhash, toxicity, vector_join
from pyspark.sql import functions as F

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def groups_of(keys, linked):
    """Smallest reachable key of each key, by brute force."""
    root = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def random_text(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(words))


def test_quality_measures(documents):
    rng = random.Random(1)
    texts = [None, "", " \t\n", "a b c a b c", "x " * 60, "one\n\none\n #$% \r\n#$% ", FILLER * 40, "é\u00a0ß\x1c|" * 30,
             *["".join(rng.choices(["a", "b", "c", " ", "\n", "#", "\x0b"], k=rng.randint(0, 300))) for _ in range(200)]]
    rows = quality.judge_documents(documents(texts)).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}
    assert got == {i: brute.quality(t) for i, t in enumerate(texts)}


def test_hosts_with_mostly_bad_documents_are_rejected(documents, no_documents, clashing):
    rng = random.Random(2)
    good = [random_text(rng, 80) for _ in range(60)]
    texts = [(t, "good") for t in good[:40]] + [("short", "bad")] * 40 + [(good[41], "bad"), ("short", "good"), (good[42], None)]
    docs = documents(texts, **clashing)
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(40), 82}
    assert {r.doc_id for r in quality.judge_documents(docs).where("kept").collect()} == {*range(40), 82}
    assert quality.keep_good_documents(no_documents).count() == 0


def plain_fingerprint(text):
    words = brute.WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in [None, "", " ", "One", "one TWO three", "a b c d e", "É é\x1c x\x0b y", FILLER * 9]:
        assert simhash.fingerprint(text) & (1 << 64) - 1 == plain_fingerprint(text)


def test_all_close_fingerprints_are_joined(spark):
    rng = random.Random(4)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    points = {0, (1 << 64) - 1} | {s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 7))) for s in seeds for _ in range(25)}
    signed = [p - (1 << 64) if p >> 63 else p for p in points]
    links = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    assert {p: got.get(p, p) for p in signed} == groups_of(signed, close)


def test_one_document_per_group_stays(spark, documents, no_documents, clashing):
    rng = random.Random(6)
    first, second = random_text(rng, 400), random_text(rng, 400)
    docs = documents([first, second, first, first.upper(), None, "", second + "", first], **clashing)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 4}
    unnamed = docs.withColumn("doc_id", F.when(F.col("doc_id") < 6, F.col("doc_id")))
    assert simhash.keep_one_per_group(unnamed).count() == 5
    assert simhash.keep_one_per_group(no_documents).count() == 0


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = [*chain, *[(7, i) for i in range(200, 400)], (3, 3), (399, 2), (None, 5), (2, 399)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == groups_of({n for link in real for n in link}, real)


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(8)
    centers = rng.normal(size=(30, 8))
    vectors = [(c + rng.normal(scale=s, size=8)).tolist() for c in centers for s in (0, 0, .02, .05, .1, .1, .2)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(900, None, 0), (901, [0.0] * 8, 0), (902, [None] * 8, 0), (903, [float("nan")] * 8, 1), (904, vectors[0], None),
             (905, [1e200] * 8, 0), (906, [1e-200] * 8, 0), (907, [1.0, 1.0], 0), (908, [2.0, 2.0], 0), (909, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    usable = {i: (np.array(v) / np.max(np.abs(v)), y) for i, v, y in rows
              if y is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    close = [(a, b) for a, (v, y) in usable.items() for b, (w, z) in usable.items()
             if a < b and y == z and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.98]
    links, groups = Counter(i for pair in close for i in pair), groups_of([r[0] for r in rows], close)
    for options in ({}, {"pivots": 5, "block_rows": 16}):
        got = vector_join.near_copies(table, **options).collect()
        assert {r.key: (r.n_links, r.component_id, r.kept) for r in got} == {
            i: (links[i], groups[i], groups[i] == i) for i, *_ in rows}
    assert vector_join.near_copies(table.where("false")).count() == 0


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 20), (None, 500), ("d", 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # In code point order a, b, c, d and null weigh 1, 2, 3, 1, 2; a, c and d reach their limits.
    assert got == pytest.approx({"a": 30, "c": 60, "d": 0, "b": 720, None: 720})


def test_mix_reaches_targets_and_reruns_agree(documents, no_documents, clashing):
    rng = random.Random(9)
    texts = [(random_text(rng, rng.randint(0, 60)), rng.choice("aaaaaabc")) for _ in range(900)] + [(None, "a"), ("x y", None)]
    docs = documents(texts, **clashing)
    rows = mixing.mix_counts(docs).collect()
    taken, targets = Counter(), {}
    for r in rows:
        source = texts[r.key][1]
        assert 0 <= r.copies <= 3 and r.size == len((texts[r.key][0] or "").split())
        taken[source] += r.copies * r.size
        targets[source] = r.target
    assert all(abs(taken[s] - t) <= 30 for s, t in targets.items())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.repartition(3).collect()) == Counter({r.key: r.copies for r in rows if r.copies})
    assert mixing.mix_documents(no_documents).count() == 0 and mixing.mix_counts(no_documents).count() == 0


def test_mix_matches_plain_pareto_sampling(documents):
    rng = random.Random(21)
    docs = documents([(random_text(rng, rng.choice([3, 8, 200, 400])), "abc"[i % 7 // 3]) for i in range(600)])
    sized = mixing.sized_documents(docs).collect()
    copies = {r.key: r for r in mixing.mix_counts(docs).collect()}
    for source in "abc":
        rows = [r for r in sized if r.source == source]
        total, target = sum(r.size for r in rows), copies[rows[0].key].target
        whole, part = divmod(target / total, 1)
        preference = {r.key: 1000 * r.size // (r.size + mixing.HALF_PREFERRED) for r in rows}
        usual = sum(r.size * preference[r.key] for r in rows) / total
        chance = {k: part + mixing.TILT * min(part, 1 - part) * (p - usual) / 1000 for k, p in preference.items()}
        assert sum(r.size * chance[r.key] for r in rows) == pytest.approx(part * total)
        missing, taken = target - whole * total, set()
        for r in sorted(rows, key=lambda r: r.draw / (1 - r.draw) * (1 - chance[r.key]) / (chance[r.key] or 1e-300)):
            if part and r.size / 2 <= missing:
                taken.add(r.key)
            missing -= r.size
        assert {r.key: copies[r.key].copies for r in rows} == {r.key: whole + (r.key in taken) for r in rows}
        # Beside whole copies, fragments have lower odds than the long documents of their source.
        assert not part or max(chance[r.key] for r in rows if r.size < 9) < min(chance[r.key] for r in rows if r.size > 99)


def test_tokens_equal_the_tokenizer_library(documents, no_documents, clashing):
    from tokenizers import Tokenizer

    library, vocabulary = Tokenizer.from_file(VOCABULARY), bpe.Vocabulary.read(VOCABULARY)
    rng = random.Random(10)
    texts = [None, "", "  ", "Don't I'LL he's", "ΑΣ İ ẞ ǅ ½ ² e\u0301", "a<|endoftext|>b <|ENDOFTEXT|>", "x\x1cy\x85z", "🙂👩‍👧",
             "ab" * 4000, "a" * 3001, FILLER * 50, *["".join(chr(rng.randint(1, 0x2fff)) for _ in range(200)) for _ in range(60)]]
    docs = documents(texts, **clashing, ids="x", start="x", text_2="x")
    rows = bpe.decode_documents(bpe.encode_documents(docs.drop("ids"), vocabulary), vocabulary).collect()
    assert rows == bpe.encode_and_decode(docs, vocabulary).collect()
    for r in rows:
        wanted = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == wanted
        assert r.decoded == library.decode(wanted, skip_special_tokens=False)
    assert bpe.encode_and_decode(no_documents, vocabulary).count() == 0


def test_held_out_toxic_texts_are_found(spark, documents, clashing):
    rng = random.Random(11)
    # Invented insults; one appears only with changing endings.
    insults = ["grubnik", "slothead", "vilmar"]
    texts, labels = [], []
    for i in range(400):
        words, toxic = random_text(rng, rng.randint(20, 200)).split(), i % 5 == 0
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(insults) + rng.choice(["", "s", "ak", "ung"]))
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    docs = documents([*texts, None, ""], **clashing)
    table = spark.createDataFrame([*labels, (401, None), (999, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(toxicity.sample_labelled(docs, table, F.col("doc_id") < 300))
    scored = model.score(docs)
    assert scored.columns == [*docs.columns, "score"]
    scores = {r.doc_id: r.score for r in scored.collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[400] < 0.5 and scores[401] < 0.5
    assert sum((scores[i] >= 0.5) == bool(y) for i, y in labels[300:]) >= 98


def test_toxicity_without_both_labels(spark, documents):
    docs = documents(["a b", None])
    for rows, score in (([], 0.0), ([(0, 0)], 0.0), ([(0, 1)], 1.0)):
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        got = toxicity.fit_toxicity(toxicity.sample_labelled(docs, labels)).score(docs).collect()
        assert [r.score for r in got] == [score] * 2


def test_pipeline_stages(spark, documents, tmp_path):
    import corpus_pipeline

    rng = random.Random(12)
    texts = [(random_text(rng, 90), s) for s in "ab" * 30]
    secret = "AKIA" + "Q7" * 8
    texts += [texts[0], ("too short", "a"), (random_text(rng, 90) + f" {secret} " + random_text(rng, 9), "b"), (None, None)]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    rows = {r.doc_id: r.text for r in docs.collect()}
    assert set(rows) == {*range(60), 62} and "<CREDENTIAL>" in rows[62] and secret not in rows[62]
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} <= set(rows) and all(r.ids for r in out)
