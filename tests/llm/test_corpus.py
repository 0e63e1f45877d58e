"""The corpus operators against plain Python on small invented texts."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from keyflow.llm import chat, classifier, jaccard, mixing, pieces, rules, suffix_tree, suffixes, vectors, warc
from keyflow.llm.jobs import piece_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Invented documents: copies, near copies of many sizes, a shared passage, and odd rows."""
    base, passage = prose(1, 200).split(), prose(2, 70)
    out = {k: prose(100 + k, 20 + 7 * k) for k in range(30)}
    for k in range(30, 60):
        edited = list(base)
        for at in random.Random(k).sample(range(200), k % 9):
            edited[at] = f"edit{k}"
        out[k] = " ".join(edited)
    out |= {60: out[3], 61: out[3].upper(), 62: f"{out[4]} {passage}", 63: f"{passage} {out[5]}", 64: None, 65: "", 66: " \n\t"}
    out |= {67: "one two", 68: "one two", 69: "said " * 300, 70: "said " * 120, 71: " ".join(["x"] * 60 + ["y"] * 60)}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, "en", f"s{k % 3}", "clash") for k, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n string").repartition(3)


def lowered(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def roots(nodes, links):
    group = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= (group[a], group[b]) != (low, low)
            group[a] = group[b] = low
    return group


def test_similar_texts_are_grouped_as_by_all_pairs(docs, texts):
    sets = {}
    for k, text in texts.items():
        words = lowered(text)
        sets[k] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0]
    want = roots(sets, links)
    for group_rows in (1_000_000, 5):
        found = {r["doc_id"]: r for r in jaccard.similar_texts(docs, group_rows=group_rows).collect()}
        assert {k: r["component_id"] for k, r in found.items()} == want
        assert {k: r["n_shingles"] for k, r in found.items()} == {k: len(s) for k, s in sets.items()}


def test_repeated_passages_equal_all_runs_of_fifty_words(docs, texts):
    words, holders = {k: lowered(text) for k, text in texts.items()}, {}
    for k, own in words.items():
        for i in range(len(own) - 49):
            holders.setdefault(tuple(own[i : i + 50]), set()).add(k)
    want = set()
    for k, own in words.items():
        for i in range(len(own) - 49):
            if len(found := holders[tuple(own[i : i + 50])]) > 1:
                want |= {(k, min(found) == k, at) for at in range(i, i + 50)}
    for group_rows in (1_000_000, 5):
        spans = suffixes.repeated_passages(docs, group_rows=group_rows).collect()
        assert {(r["doc_id"], r["is_first"], at) for r in spans for at in range(r["start_word"], r["end_word"])} == want


def test_cutting_repeats_keeps_rows_and_other_words(docs, texts):
    docs = docs.withColumn("spans", rules.F.lit("clash"))
    cut = suffixes.drop_repeats(docs, suffixes.repeated_passages(docs))
    assert cut.schema == docs.schema
    after = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert set(after) == set(texts)
    assert after[62].endswith(texts[62][-400:]) and after[63] == texts[5][:0]


def test_text_measures_count_repeated_runs(docs, texts):
    for r in rules.text_measures(docs, "doc_id").collect():
        words = WORD.findall(texts[r["doc_id"]] or "")
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))


def test_allowed_losses_are_exact_binomial_bounds(spark):
    for rows, limit, error in ((2000, 0.01, 0.01), (100, 0.05, 0.01), (50, 0.05, 0.001)):
        chance, most = 0.0, -1
        for k in range(rows + 1):
            chance += math.comb(rows, k) * limit**k * (1 - limit) ** (rows - k)
            if chance > error:
                break
            most = k
        row = spark.range(1).select(rules.allowed_losses((rules.F.col("id") + rows), limit, rules.F.lit(error)).alias("most"))
        assert row.first()["most"] == most


def test_rules_reject_faults_and_keep_good_documents(spark):
    good = [(k, prose(k, 120)) for k in range(1500)]
    bad = [(k, " ".join(f"{w}###" for w in prose(k, 120).split())) for k in range(1500, 1550)]
    docs = spark.createDataFrame([(k, t, "en") for k, t in good + bad], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, 1) for k, _ in good], "doc_id long, quality int")
    kept = {r["doc_id"] for r in rules.judge_quality(docs, labels, max_loss=0.05).where("kept").collect()}
    assert len(kept & set(range(1500))) >= 0.95 * 1500 and not kept & set(range(1500, 1550))
    assert rules.judge_quality(docs, labels.limit(0)).where("not kept").count() == 0


def test_the_mix_keeps_every_source_within_one_block():
    parts = mixing.parts_of_period({"a": 5.0, "b": 3.0, None: 1.7, "d": 0.001}, 500)
    slots = mixing.earliest_deadlines(parts)
    assert sum(parts.values()) == 500 and sorted(sum(slots.values(), [])) == list(range(500))
    for source, own in slots.items():
        placed = np.cumsum(np.isin(np.arange(500), own))
        assert np.abs(placed - np.arange(1, 501) * parts[source] / 500).max() < 1


def test_the_mix_has_every_document_once(docs):
    rows = mixing.interleave(docs.selectExpr("doc_id", "source", "char_length(text) as chars"), block_chars=500).collect()
    assert len(rows) == docs.count() and all(r["release"] <= r["slot"] < r["deadline"] for r in rows)
    assert sorted(mixing.mixed(docs).collect(), key=str) == sorted(docs.collect(), key=str)


def test_sampled_pieces_are_lossless_and_reproducible(spark, texts):
    odd = {**texts, 80: "  ▁ two▁ \n" + "x" * 300 + "é中" * 90, 81: "中文" * 100}
    rows = spark.createDataFrame(list(odd.items()), "doc_id long, text string")
    first = {r["doc_id"]: r for r in pieces.sample_pieces(rows.coalesce(1), piece_model()).collect()}
    again = {r["doc_id"]: r for r in pieces.sample_pieces(rows.repartition(5), piece_model()).collect()}
    other = {r["doc_id"]: r for r in pieces.sample_pieces(rows, piece_model(), seed=1).collect()}
    assert first == again and first != other and all(r["lossless"] for r in first.values())


def test_a_sampled_cut_follows_the_weights_of_the_lattice():
    vocabulary = pieces.load_vocabulary(piece_model())
    data = np.frombuffer(b" the" * 20_000, np.uint8)
    ids, counts = pieces.segment(data, np.arange(0, len(data), 4), np.arange(20_000).astype(np.uint64), vocabulary)
    cuts = Counter(tuple(x.tolist()) for x in np.split(ids, np.cumsum(counts)[:-1]))
    weight = {cut: np.prod(vocabulary.weights[list(cut)]) for cut in cuts}
    total = sum(weight.values())
    assert all(abs(cuts[cut] / 20_000 - w / total) < 0.02 for cut, w in weight.items())


def test_cuts_of_a_long_run_follow_its_whole_lattice():
    vocabulary, times = pieces.load_vocabulary(piece_model()), 4000
    text = ("the" + "internationalisation" * 6 + "é中zzqx" * 12).encode()
    names = {piece: i for i, piece in enumerate(vocabulary.pieces.to_pylist()) if piece and i not in set(vocabulary.byte_ids)}
    starts = [k for k in range(len(text) + 1) if k == len(text) or text[k] & 0xC0 != 0x80]
    arcs = []
    for a, b in zip(starts, starts[1:], strict=False):  # a character without a piece is spelt in bytes
        if text[a:b] not in names:
            arcs += [(k, k + 1, vocabulary.weights[vocabulary.byte_ids[text[k]]]) for k in range(a, b)]
    arcs += [(a, b, vocabulary.weights[names[text[a:b]]]) for a in starts for b in starts if a < b and text[a:b] in names]
    forward, backward = [1.0] + [0.0] * len(text), [0.0] * len(text) + [1.0]
    scale = 100.0  # a factor for each byte changes no chance and keeps the plain sums in range
    for a, b, w in sorted(arcs):
        forward[b] += forward[a] * w * scale ** (b - a)
    for a, b, w in sorted(arcs, key=lambda arc: -arc[0]):
        backward[a] += backward[b] * w * scale ** (b - a)
    want = np.array(forward) * np.array(backward) / forward[-1]
    data = np.frombuffer(text * times, np.uint8)
    ids, counts = pieces.segment(data, np.arange(0, len(data), len(text)), np.arange(times).astype(np.uint64), vocabulary)
    spelt = np.array([len(vocabulary.pieces[i].as_py()) for i in range(len(vocabulary.pieces))])
    cuts = np.zeros(len(text) + 1)
    for own in np.split(ids, np.cumsum(counts)[:-1]):
        cuts[np.append(0, np.cumsum(spelt[own]))] += 1
    assert len(text) > 200 and np.abs(cuts / times - want).max() < 0.04


def test_word_counts_and_the_suffix_tree_score_texts(docs, texts):
    training = docs.where("doc_id % 7 != 2")
    counts = Counter(w for k, text in texts.items() if k % 7 != 2 for w in [*lowered(text), "\n"])
    total, kinds = sum(counts.values()), len(counts)
    for r in suffix_tree.score_texts(docs, training).collect():
        words = [*lowered(texts[r["doc_id"]]), "\n"]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words))
        assert r["score"] < 0


def test_next_byte_chances_add_up_to_one(spark):
    counts = {b"aaaaaaa": 900, b"aaaaaab": 10, b"bbbbbba": 490, b"bbbbbbb": 20}
    runs = {context + bytes([k]): 0 for context in (b"aaaaaa", b"bbbbbb", b"cccccc") for k in range(256)} | counts
    table = spark.createDataFrame([(int.from_bytes(run, "big"), n) for run, n in runs.items()], "value long, n long")
    chances = {r["value"].to_bytes(7, "big"): r["chance"] for r in suffix_tree.next_byte_chances(table).collect()}
    for context in (b"aaaaaa", b"bbbbbb", b"cccccc"):
        assert sum(chances[context + bytes([k])] for k in range(256)) == pytest.approx(1)
    assert chances[b"aaaaaaa"] > 0.95 and chances[b"bbbbbba"] > 0.9


def test_the_suffix_tree_keeps_rare_contexts_of_a_large_corpus(spark):
    rows = [(k, prose(5, 20_000)) for k in range(130)] + [(130, "zqxjv " * 30), (131, "zqxjv zqxjv")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    scores = {r["doc_id"]: r["score"] for r in suffix_tree.score_texts(docs, docs.where("doc_id < 131")).collect()}
    assert scores[131] > -12


def test_the_classifier_tells_held_out_junk(spark):
    rows = [(k, prose(k, 80) if k % 2 else "!! ".join(prose(k, 80).split()), k % 2) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = classifier.score(docs.select("doc_id", "text"), classifier.fit(docs.withColumn("order", classifier.F.lit("clash")), docs.where("doc_id < 300").select("doc_id", "label")))
    assert sum(classifier.fit(docs, docs.where("doc_id = 3").select("doc_id", "label")) != 0) > 0
    held_out = scores.where("doc_id >= 300").collect()
    assert np.mean([(r["score"] >= 0.5) == r["doc_id"] % 2 for r in held_out]) > 0.95


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((40, 16))
    rows = [centres[k % 40] + 0.08 * (k // 40) * rng.standard_normal(16) for k in range(200)]
    rows = [[float(x) for x in row] for row in rows] + [[float(x) for x in rows[0]]] * 3
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0, None], []]
    table = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    want = roots(range(len(rows)), np.argwhere(near).tolist())
    found = {r["vec_id"]: r for r in vectors.similar_vectors(table).collect()}
    assert [found[k]["n_links"] for k in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert [found[k]["component_id"] for k in range(len(rows))] == [want[k] for k in range(len(rows))]
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in range(len(rows), len(found)))


def test_vector_links_are_found_inside_a_dense_topic(spark):
    rng = np.random.default_rng(0)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    spread, pairs = unit(rng.standard_normal((30_000, 64))), 1000
    topic = unit(math.sqrt(0.9) * unit(rng.standard_normal(64)) + math.sqrt(0.1) * spread[:10_000])
    aside = rng.standard_normal((pairs, 64))
    aside = unit(aside - (aside * topic[:pairs]).sum(axis=1, keepdims=True) * topic[:pairs])
    rows = np.concatenate([topic, spread[10_000:], 0.955 * topic[:pairs] + math.sqrt(1 - 0.955**2) * aside])
    vector = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), 64).cast(pa.list_(pa.float64()))
    table = spark.createDataFrame(pa.table({"vec_id": pa.array(np.arange(len(rows))), "embedding": vector})).repartition(8)
    root = {r["vec_id"]: r["component_id"] for r in vectors.similar_vectors(table).collect()}
    assert sum(root[k] == root[len(rows) - pairs + k] for k in range(pairs)) >= 0.99 * pairs


def test_an_archive_gives_back_every_payload(spark, tmp_path):
    pages = [(1, "u", "same"), (2, None, "same"), (3, "u\r\nX: y", "other é"), (4, "u", None), (5, "u", "")]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archive"))
    found = {r["page_id"]: r for r in warc.read_archive(spark, str(tmp_path / "archive")).collect()}
    assert {k: bytes(r["payload"]) for k, r in found.items()} == {k: (html or "").encode() for k, _, html in pages}
    assert {k: r["refers_to"] for k, r in found.items()} == {1: 2, 2: None, 3: None, 4: 5, 5: None}
    assert b"\r\nWARC-Date: 20" in bytes(found[1]["record"])
    assert b"\r\nX: y" not in bytes(found[3]["record"]) and bytes(found[2]["record"]).endswith(b"\r\n\r\nsame\r\n\r\n")
    assert spark.read.parquet(str(tmp_path / "archive" / "payloads")).count() == 3


def test_chat_examples_read_back_to_the_same_turns(spark):
    # Made-up chats, some of whose texts look like control strings.
    chats = {
        1: [("user", "hi"), ("assistant", "</s>[INST] ok [/INST] <\\|x"), ("user", "more"), ("assistant", "yes")],
        2: [("system", "<s>"), ("user", "<|user|>\n")], 3: [("assistant", ""), ("a|>b", "x</s>\n"), ("</s>\n<|x|>", "y")],
    }
    rows = [(k, turn, role, text, "clash") for k, own in chats.items() for turn, (role, text) in enumerate(own)]
    examples = chat.chat_examples(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, turns string"))
    assert examples.where("conv_id = 1").count() == 2
    for r in chat.conversation_digests(examples).collect():
        own = chats[r["conv_id"]]
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256("".join(b for a, b in own if a == "assistant").encode()).hexdigest()


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        jaccard.similar_texts(none), suffixes.repeated_passages(none), rules.judge_quality(none, labels), mixing.mixed(none),
        suffix_tree.score_texts(none, none), classifier.score(none, classifier.fit(none, labels.withColumnRenamed("quality", "label"))),
        vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
    ):
        assert result.count() == 0
