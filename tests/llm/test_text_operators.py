"""Text operators against brute-force versions over the small tables and over odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from revexport.llm import chat_format, contamination, line_dedup, near_duplicates, repeated_passages, secret_scan, toxicity
from revexport.llm.common import read_table

DOCS = "doc_id long, text string, score double, _bucket int"


def odd_docs(spark):
    """Made-up rows: NULL and empty texts, a long one, copies, near copies and clashing column names."""
    words = [f"word{i}" for i in range(400)]
    long = " ".join(words * 30)
    near = " ".join([*words[:200], "other", *words[201:400]])
    rows = [(1, " ".join(words)), (2, near), (3, " ".join(words)), (4, None), (5, ""), (6, long), (7, "a b"), (None, "no id here"), (8, "one two three four five six\nSIX five, four three two one"), (9, "All rights reserved.\n\n--\nred green blue grey"), (10, "all rights reserved\n\n--\nred green blue grey pink\nred green blue")]
    return spark.createDataFrame([(i, t, 0.5, 1) for i, t in rows], DOCS)


@pytest.fixture(scope="module", params=["small", "odd"])
def docs(request, spark, small_dir):
    return odd_docs(spark) if request.param == "odd" else read_table(spark, small_dir, "documents")


def test_near_duplicate_classes_match_all_pairs(docs):
    texts = {r.doc_id: r.text or "" for r in docs.where("doc_id is not null").collect()}
    bags = {i: Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) for i, w in ((i, t.split()) for i, t in texts.items())}
    root = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and root[a] != root[b]:
                both, total = sum((bags[a] & bags[b]).values()), sum(bags[a].values()) + sum(bags[b].values())
                if both >= 0.8 * (total - both) - 1e-9:
                    low, high = sorted((root[a], root[b]))
                    root = {i: low if r == high else r for i, r in root.items()}
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect() if r.doc_id is not None}
    assert found == root


def test_shuffled_revision_chains_stay_whole():
    """Made-up revisions, of which only neighbours are similar enough to be linked."""
    revisions = [" ".join(f"w{k}" for k in range(2 * i, 2 * i + 24)) for i in range(41)]
    pick = random.Random(5)
    orders = [[4, 1, 2, 3, 5, 0, 6, 7, 8, 9, 10]] + [pick.sample(range(n), n) for n in (11, 41) for _ in range(60)]
    for order in orders:
        assert set(near_duplicates.similar_groups([revisions[i] for i in order], 0.8)) == {0}, order
    apart = [revisions[i] for i in pick.sample([i for i in range(41) if i not in (13, 30)], 39)]
    assert sorted(Counter(near_duplicates.similar_groups(apart, 0.8).tolist()).values()) == [10, 13, 16]


def test_repeated_passages_match_brute_force(docs):
    found = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    seen: dict[bytes, int] = {}
    for r in docs.where("doc_id is not null").orderBy("doc_id").collect():
        body = (r.text or "").encode()
        gone = bytearray(len(body))
        for i in range(len(body) - 49):
            if seen.setdefault(body[i : i + 50], r.doc_id) < r.doc_id:
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(body, gone, strict=True) if not g)
        assert (found[r.doc_id].n_bytes, found[r.doc_id].n_removed, bytes(found[r.doc_id].kept)) == (len(body), sum(gone), kept)


@pytest.mark.parametrize(("length", "shard"), [(5, 64), (6, 200), (50, 4096)])
def test_merged_transforms_find_the_smallest_owner(length, shard, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", shard)
    pick = random.Random(length)
    segments = ["".join(pick.choice("ab") for _ in range(pick.randint(length, length + 12))).encode() * 2 for _ in range(60)]
    owners = np.array([pick.randrange(30) for _ in segments])
    strings = [[s[k : k + length] for k in range(len(s) - length + 1)] for s in segments]
    smallest = {}
    for owner, found in sorted(zip(owners.tolist(), strings, strict=True)):
        for x in found:
            smallest.setdefault(x, owner)
    found = repeated_passages.smallest_owners(segments, owners, length)
    assert [list(f) for f in found] == [[smallest[x] for x in held] for held in strings]


def test_line_dedup_matches_all_earlier_lines(docs):
    lines, removed = [], defaultdict(list)
    for r in docs.where("doc_id is not null and text is not null").orderBy("doc_id").collect():
        for i, line in enumerate(r.text.split("\n")):
            words = {w for w in re.split(line_dedup.BETWEEN_WORDS, line.lower()) if w}
            if words:
                if any(5 * len(words & w) >= 4 * len(words | w) for w in lines):
                    removed[r.doc_id].append(i)
                lines.append(words)
    assert {r.doc_id: r.removed_lines for r in line_dedup.repeated_lines(docs).collect() if r.removed_lines} == dict(removed)


def test_lines_are_split_into_words_once(spark, monkeypatch):
    """Made-up lines, two of them near copies: comparing them takes no second look at their text."""
    split, calls = line_dedup.word_hashes, []
    monkeypatch.setattr(line_dedup, "word_hashes", lambda text: calls.append(text) or split(text))
    rows = [(1, "one two three four five six"), (2, "seven eight nine\nSix five, four three two one seven"), (3, "ten")]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.removed_lines for r in found} == {1: [], 2: [1], 3: []}
    assert len(calls) == 1


@pytest.mark.parametrize("crowd", [2, 512])
def test_crowds_of_near_copies_lose_no_line(spark, monkeypatch, crowd):
    """Made-up near copies of one line, compared with leading lines first or only with each other."""
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    words = [f"w{k}" for k in range(30)]
    rows = [(i, " ".join([*words[:i], f"other{i}", *words[i + 1 :]])) for i in range(30)] + [(30, "quite another line of words")]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.removed_lines} == set(range(1, 30))


def test_few_pairs_of_unlike_long_lines_are_compared(spark, monkeypatch):
    """Made-up long lines from one small vocabulary: all share indexed words, none is a near copy."""
    pick, pairs = random.Random(3), []
    store = line_dedup.materialize

    def counted(rows, session, purpose):
        kept = store(rows, session, purpose)
        pairs.extend([kept.count()] if purpose == "line-pairs" else [])
        return kept

    monkeypatch.setattr(line_dedup, "materialize", counted)
    rows = [(i, " ".join(f"w{k}" for k in pick.sample(range(600), 200))) for i in range(80)]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert not any(r.removed_lines for r in found)
    assert pairs and sum(pairs) < len(rows)


def test_contamination_matches_every_window(spark, docs):
    first = " ".join(docs.where("length(text) > 300").orderBy("doc_id").first().text.split()[5:25])
    items = spark.createDataFrame([(10, first), (9, "Two THREE four"), (11, None), (12, ""), (9, "a b"), (None, "no id")], "item_id long, text string")
    split = lambda t: [w for w in re.split(contamination.BETWEEN_WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]
    windows = defaultdict(set)
    for r in items.collect():
        w = split(r.text)
        for i in range(max(0, len(w) - 13) + 1 if w else 0):
            windows[tuple(w[i : i + 13])].add("" if r.item_id is None else str(r.item_id))
    found = {r.doc_id: r for r in contamination.contaminated_documents(docs, items).collect()}
    for r in docs.collect():
        w, hit, ids = split(r.text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if names := windows.get(tuple(w[i : i + size])):
                    hit |= set(range(i, i + size))
                    ids |= names
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert tuple(found[r.doc_id])[1:] == (len(w), len(hit), len(ids), digest, bool(hit) and 20 * len(hit) >= len(w))


def test_chat_events_fold_and_read_back(spark):
    """Made-up turns that quote the template's own control strings."""
    rows = [
        (1, 0, "message", 0, "user", "<|user|>\n</s>\n[INST] \\<"), (1, 1, "message", 1, "assistant", "first"), (1, 2, "delta", 1, None, " part"),
        (1, 3, "regenerate", 1, None, ""), (1, 4, "delta", 1, None, "new"), (1, 5, "delta", 1, None, " text</s>"), (1, 6, "edit", 0, None, "edited <\\"),
        (2, 0, "message", 0, "odd|>\nrole", None), (2, 0, "message", 0, "odd|>\nrole", None), (3, None, None, None, None, None),
    ]
    events = spark.createDataFrame(rows, "conv_id long, seq long, kind string, message long, role string, text string")
    rendered = chat_format.render_conversations(chat_format.final_messages(events))
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in rendered.select("conv_id", chat_format.read_turns("formatted").alias("turns")).collect()}
    assert turns == {1: [("user", "edited <\\"), ("assistant", "new text</s>")], 2: [("odd|>\nrole", "")] * 2, 3: [("", "")]}
    digest = {r.conv_id: r for r in chat_format.conversation_digests(rendered).collect()}[1]
    assert (digest.loss_chars, digest.loss_sha256) == (12, hashlib.sha256(b"new text</s>").hexdigest())


def test_toxicity_finds_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = toxicity.toxic_documents(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").where("held_out").toPandas()
    hits = ((found.predicted == 1) & (found.toxic == 1)).sum()
    assert hits / found.predicted.sum() > 0.85 and hits / (found.toxic == 1).sum() > 0.75


def test_toxicity_scores_odd_rows(spark):
    docs = odd_docs(spark)
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    scored = toxicity.score_documents(docs, labels, toxicity.F.lit(True)).collect()
    assert len(scored) == docs.count() and all(0 <= r["_toxicity"] <= 1 for r in scored)


def test_toxicity_learns_from_few_labels(spark, small_dir):
    found = toxicity.toxic_documents(spark, small_dir).join(read_table(spark, small_dir, "labels"), "doc_id").toPandas()
    hits = ((found.predicted == 1) & (found.toxic == 1)).sum()
    assert hits / found.predicted.sum() > 0.85 and hits / (found.toxic == 1).sum() > 0.5


@pytest.mark.parametrize("labels", [[], [(99, 1), (98, 0)], [(1, 1)], [(1, 1), (2, 1), (3, 0), (4, 0), (5, 0)]])
def test_toxicity_keeps_clean_texts_whatever_the_labels(spark, labels):
    """Made-up texts, of which only number 0 insults anyone."""
    texts = ["You stupid idiot, you are a worthless clown", *[f"The committee met on day {i} and agreed on the budget " * i for i in range(1, 9)], None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scored = toxicity.score_documents(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), toxicity.F.lit(True))
    assert [r.doc_id for r in scored.where(scored["_toxicity"] >= toxicity.THRESHOLD).collect()] == [0]


def test_secret_scan_learns_from_neighbours(spark):
    """Made-up keys and digests; the same digest is a secret after one word and none after another."""
    digest = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(60)]
    findings = spark.createDataFrame([(d, "token =" if i % 2 else "commit", "the", "src", i % 2) for i, d in enumerate(digest[:58])], "candidate string, before string, after string, path string, secret int")
    docs = spark.createDataFrame([(1, f'token = "{digest[58]}" the', "src"), (2, f"commit {digest[59]} the", "src"), (3, None, None), (4, "", "src")], "doc_id long, text string, source string")
    assert {(r.doc_id, r.secret) for r in secret_scan.scan_secrets(docs, findings).collect()} == {(1, True), (2, False)}


def test_secret_candidates_of_any_length(spark):
    """Made-up credentials: short values count after a credential word, long ones anywhere."""
    letters = "QwErTzUiOpAsDfGhJkLyXcVbNmQwErTz"
    texts = ["password=Hunter2024!", "the pwd: s3cr3t-pass, and more", f"see {letters} here", "api_key = 'abc'", "a key to the door", "x=1 y: 2", "token:", "", None]
    docs = spark.createDataFrame([(i, t, "src") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {(r.doc_id, r.candidate) for r in secret_scan.candidates(docs).collect()}
    assert found == {(0, "Hunter2024!"), (1, "s3cr3t-pass"), (2, letters), (3, "abc")}
