"""Source distances, benchmark passages and repaired conversations against plain Python."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from functools import cache

import pytest

from keyflow.llm import decontaminate, divergence, repair

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def small(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeé9", k=pick.randint(1, 3))) for _ in range(words))


# --- source distances ---------------------------------------------------------


def plain_audit(rows, least_docs, smooth, top):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms, lang, source = TERM.findall(small(text)), lang or "", source or ""
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    kept = {lang: [t for t, n in own.items() if n >= least_docs] for lang, own in docs.items()}

    def chances(lang, own):
        total = sum(own[t] for t in kept[lang]) + smooth * len(kept[lang])
        return {t: 1 + 10**9 * (own[t] + smooth) // total for t in kept[lang]}

    p = {key: chances(key[0], own) for key, own in counts.items()}
    out = set()
    for lang, source in counts:
        whole = chances(lang, sum((own for key, own in counts.items() if key[0] == lang), Counter()))
        mine = p[lang, source]
        pairs = [(sum(abs(mine[t] - own[t]) for t in mine), other) for (tongue, other), own in p.items() if tongue == lang and other != source]
        terms = [(mine[t] - whole[t], t) for t in mine if counts[lang, source][t] and mine[t] > whole[t]]
        for part, items, most in (("pair", pairs, None), ("term", terms, top)):
            ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
            out |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


def test_source_distances_equal_a_plain_count(spark):
    rows = [(prose(k, 30 + k % 50), "en" if k % 3 else "de", f"s{min(k % 11, 5)}") for k in range(400)]
    rows += [(None, "en", None), ("", "fr", "s1"), ("9 -- 9", "fr", "s2"), ("ÀB ab ab", None, "s1"), (prose(7, 3000), "en", "long")] + rows[:20]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "text string, lang string, source string, value string").repartition(5)
    want = plain_audit(rows, 8, 5, 10)
    assert {tuple(r) for r in divergence.audit_sources(docs, least_docs=8, top=10).collect()} == want
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_source_distances_do_not_depend_on_the_size_of_batches(spark):
    rows = [(prose(k, 40), "en" if k % 3 else "de", f"s{k % 7}") for k in range(200)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 50)
    try:
        found = {tuple(r) for r in divergence.audit_sources(docs, least_docs=8, top=10).collect()}
    finally:
        spark.conf.set(size, before)
    assert found == plain_audit(rows, 8, 5, 10)


def test_small_blocks_give_the_same_sorted_runs(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(divergence, "BLOCK_POSTINGS", 60)
    monkeypatch.setattr(divergence, "PIECE", 7)
    texts = [prose(k, 40) for k in range(50)]
    batches = [pa.record_batch({"text": pa.array([t]), "lang": pa.array(["en"]), "source": pa.array([f"s{k % 3}"])}) for k, t in enumerate(texts)]
    runs = [batch for batch in divergence._index(batches)]
    assert len(runs) > 3
    table = pa.Table.from_batches(runs).sort_by([("shard", "ascending"), ("lang", "ascending"), ("first", "ascending")])
    merged = list(divergence.merge_runs(divergence._pieces(table.to_batches())))
    assert [entry[0] for entry in merged] == sorted(entry[0] for entry in merged)
    found = Counter()
    for (*_, term), _, sources, counts in merged:
        found.update({(source, term): count for source, count in zip(sources, counts, strict=True)})
    want = Counter((f"s{k % 3}", t) for k, text in enumerate(texts) for t in TERM.findall(text))
    assert +found == want


# --- benchmark passages -------------------------------------------------------


def plain_hits(text, items, span):
    words, hit, found = WORD.findall(small(text)), set(), set()
    for item, words_of in items:
        n = min(span, len(words_of))
        windows = {tuple(words_of[i : i + n]) for i in range(len(words_of) - n + 1)} if n else set()
        for at in range(len(words) - n + 1):
            if tuple(words[at : at + n]) in windows:
                hit |= set(range(at, at + n))
                found.add("" if item is None else str(item))
    return len(words), len(hit), sorted(found)


def test_benchmark_hits_equal_all_windows(spark):
    long = [prose(k, 25) for k in range(12)]
    items = [(k, text) for k, text in enumerate(long)] + [(20, "two  words"), (21, "Only"), (3, prose(40, 15)), (None, prose(41, 12)), (22, None), (23, "!"), (24, "x " * 40)]
    items += [(25, long[2]), (26, " ".join(prose(50, 7).split()))]
    texts = [prose(100 + k, 60) for k in range(30)]
    texts += [f"{texts[k]} {' '.join(long[k % 12].upper().split()[k % 5 : k % 5 + 8 + k % 6])}. {texts[k + 1]}" for k in range(25)]
    texts += [None, "", "only two, words", "x " * 9, "x " * 300, prose(50, 7), long[1], prose(41, 12), prose(40, 15), texts[0], texts[31]]
    rows = [(None if k == 5 else k // 2 if k > 60 else k, text, -1) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int").repartition(4)
    table = spark.createDataFrame(items, "item_id long, text string")
    for own, span in ((items, 10), (items[:12], 10), (items, 6)):
        plain = [(item, WORD.findall(small(text))) for item, text in own]
        want = Counter((doc_id, str(plain_hits(text, plain, span))) for doc_id, text, _ in rows)
        found = decontaminate.benchmark_hits(docs, spark.createDataFrame(own, table.schema), span=span).collect()
        assert Counter((r["doc_id"], str((r["n_words"], r["n_hit"], r["items"]))) for r in found) == want


def test_no_benchmark_or_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert {tuple(r) for r in decontaminate.benchmark_hits(docs, none).selectExpr("doc_id", "n_words", "n_hit").collect()} == {(1, 3, 0), (2, 0, 0)}
    assert decontaminate.benchmark_hits(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


# --- conversations ------------------------------------------------------------


def plain_repair(turns):
    """The cheapest edits by trying all, for one conversation's ``(turn, role, text)`` in order."""
    words = lambda text: re.sub(r"[\x20\x09-\x0D]", "", text)
    seen, faults = set(), []
    for _, role, text in turns:
        fault = "blank" if not words(text) else "duplicate" if (role, text) in seen else "truncated" if words(text)[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
    grammar = re.compile("(s?(ua)+)?")

    @cache
    def ways(at, state):
        # States are the initials so far that matter: "" at the start, else the last one.
        if at == len(turns):
            found = [(0, "", ())] if state in ("", "a") else []
        else:
            _, role, text = turns[at]
            found = [(c + 2, "D" + e, r) for c, e, r in ways(at + 1, state)]
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 * (faults[at] == "truncated")
                for edit, cost, name in (("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")):
                    if (state, name[0]) in {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}:
                        found += [(c + cost + extra, edit + e, ((name, text), *r)) for c, e, r in ways(at + 1, name[0])]
        return [min(found)] if found else []

    def with_inserts(limit=3):
        """Put up to ``limit`` inserts anywhere: small cases only need few."""
        best = []

        def go(at, state, inserts, cost, edits, out):
            if at == len(turns) and state in ("", "a"):
                best.append((cost, edits, tuple(out)))
            if inserts < limit:
                name = "assistant" if state == "u" else "user"
                go(at, name[0], inserts + 1, cost + 5, edits + "I", [*out, (name, "")])
            if at < len(turns):
                _, role, text = turns[at]
                go(at + 1, state, inserts, cost + 2, edits + "D", out)
                if faults[at] not in ("blank", "duplicate"):
                    extra = 5 * (faults[at] == "truncated")
                    for edit, more, name in (("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")):
                        if (state, name[0]) in {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}:
                            go(at + 1, name[0], inserts, cost + more + extra, edits + edit, [*out, (name, text)])

        go(0, "", 0, 0, "", [])
        return min(best)

    cost, edits, left = with_inserts()
    assert cost <= min(ways(0, ""))[0] and grammar.fullmatch("".join(role[0] for role, _ in left))
    places = {turn for turn, *_ in turns if turn is not None}
    gaps = max(places) - min(places) + 1 - len(places) if places else 0
    count = Counter(faults)
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    return gaps, count["blank"], count["duplicate"], count["truncated"], illegal, cost, edits, left


@pytest.fixture(scope="module")
def chats():
    """Made-up conversations with every fault, nulls and equal turns."""
    out = {}
    for k in range(150):
        pick = random.Random(k)
        out[k] = [
            (
                None if pick.random() < 0.05 else 2 * at if k % 10 == 0 else at,
                pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None]) if k % 3 else ["user", "assistant"][at % 2],
                pick.choice(["Yes.", "No", f"Turn {at}!", f"So {at}?", " \t", None, f"Cut {at}", f"Fine {at}. "]),
            )
            for at in range(pick.randint(1, 6))
        ]
    out[150] = [(1, "user", "Hm."), (1, "user", "Hm."), (1, "assistant", "Hm."), (1, "assistant", "A.")]
    return out


def test_repairs_are_the_cheapest_of_all(spark, chats):
    rows = [(k, *turn, "clash") for k, own in chats.items() for turn in own]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, head string").repartition(6)
    listed = spark.createDataFrame([(k,) for k in [*chats, 999, 999]], "conv_id long")
    plans = repair.plan_repairs(turns, listed)
    found = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repair.repaired_digests(turns, plans).collect()}
    left = defaultdict(list)
    for r in repair.repaired_turns(turns, plans).orderBy("conv_id", "turn").collect():
        left[r["conv_id"]].append((r["role"], r["text"]))
    assert found.pop(999) == (0, 0, 0, 0, 0, 0, "") and digests.pop(999) == hashlib.sha256().hexdigest()
    assert set(found) == set(chats) == set(digests)
    for k, own in chats.items():
        filled = [(turn, role or " ", " " if text is None else text) for turn, role, text in own]
        ordered = sorted(filled, key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
        *want, turns_left = plain_repair(ordered)
        assert found[k] == tuple(want) and left[k] == list(turns_left)
        assert digests[k] == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in turns_left).encode()).hexdigest()


def test_a_very_long_conversation_is_planned_in_one_pass():
    letters = "au" * 200_000 + "x" * 5
    (cost, edits), again = repair.cheapest_edits([letters, letters])
    assert (cost, edits) == again == (10, "D" * 5 + "K" * 400_000)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plans = repair.plan_repairs(none)
    assert plans.count() == 0 and repair.repaired_turns(none, plans).count() == 0
