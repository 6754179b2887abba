"""Corpus operators against plain Python on small made-up texts, odd rows included."""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from sieve.llm import archives, classifier, exact, language_model, lines, mixing, packing, quality, simhash, substrings
from sieve.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, size string, kept string"
WORDS = "the of and river stone light over under small great 7th house wind. Water, fire! salt".split()


def _texts():
    # Made-up texts: prose, copies, near copies, shared lines, and odd ones.
    rng = random.Random(3)
    line = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    texts = ["\n".join(line(rng.randint(3, 30)) for _ in range(rng.randint(1, 9))) for _ in range(40)]
    shared = line(25)
    texts += [f"{t}\n{shared}" for t in texts[:6]] + texts[:5] + [texts[7] + " end"]
    return [*texts, None, "", " \n\t ", "one", "two words", "é" * 60, "a" * 500, "\x0b".join(WORDS), line(9000)]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like results must not get in the way.
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 4}", "x", "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures_and_verdict(docs, empty):
    assert quality.judge_quality(empty).count() == 0
    for row in quality.judge_quality(docs).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_repeat_words, row.n_dup_lines) == (len(covered), len(full) - len(set(full)))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert row.kept in (True, False) and not (row.kept and row.base_failed)


def test_groups_equal_all_pairs(docs, empty):
    assert simhash.near_duplicates(empty).count() == 0
    marks = {i: simhash.fingerprint((t or "").encode()) for i, t in enumerate(_texts())}
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if ((marks[a] ^ marks[b]) & (2**64 - 1)).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()} == group
    words = "a b c d".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in (0, 1)]
    assert simhash.fingerprint(b"A b\tC  d") & (2**64 - 1) == hashes[0] & hashes[1]


def test_documents_without_an_id_stay(spark):
    rng = random.Random(8)
    one, two, three = (" ".join(_letters(rng) for _ in range(80)) for _ in range(3))
    rows = [(None, one), (None, one), (None, two), (4, two), (5, three), (6, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, one), (4, two), (5, three)], key=str)


def test_close_pairs_miss_nothing(spark):
    rng = random.Random(5)
    points = {rng.getrandbits(64) for _ in range(60)}
    points |= {p ^ sum(1 << b for b in rng.sample(range(64), k)) for p in list(points) for k in (1, 2, 3, 4)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in points)
    table = spark.createDataFrame([(p,) for p in signed], "bits long")
    near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert {tuple(r) for r in simhash.close_pairs(table).collect()} == near


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(60).selectExpr("id AS a", "id + 1 AS b")
    assert {r.component for r in components(chain).collect()} == {0}


def test_seats_follow_highest_quotients(spark):
    votes = {"a": 53, "b": 24, "c": 23, "d": 0}
    won = Counter()
    for _ in range(7):
        won[max(votes, key=lambda p: votes[p] / (2 * won[p] + 1))] += 1
    found = mixing.apportion(spark.createDataFrame(list(votes.items()), "p string, v long"), "v", F.lit(7))
    assert {r.p: r.quota for r in found.collect() if r.quota} == dict(won)


def test_mix_takes_its_targets(docs, empty):
    sized = lambda d: d.withColumn("size", F.size(F.split(F.trim(F.coalesce("text", F.lit("x"))), r"\s+")).cast("long"))
    assert mixing.plan_mix(sized(empty)).count() == 0
    rows = mixing.plan_mix(sized(docs)).collect()
    assert len(rows) == docs.count() and all(r.taken <= 2 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= mixing.BLOCK_WORDS
        assert own[0].target <= 2 * own[0].source_size
    texts = mixing.mixed_texts(docs).collect()
    assert sum(len(r.text.split()) for r in texts) > 0 and {r.doc_id for r in texts} <= set(range(docs.count()))


def test_exact_copies_and_a_second_load(spark, docs, scratch):
    path, state = os.path.join(scratch, "docs.parquet"), os.path.join(scratch, "state")
    docs.write.parquet(path)
    ids = {}
    for i, t in enumerate(_texts()):
        ids.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    wanted = {i: (v[0], len(v), i == v[0], hashlib.sha256(k.encode()).hexdigest()) for k, v in ids.items() for i in v}
    assert {r.doc_id: tuple(r)[1:] for r in exact.exact_duplicates(spark, path, state).collect()} == wanted
    docs.where("doc_id = 3").withColumn("doc_id", F.lit(-1).cast("long")).write.mode("append").parquet(path)
    again = {r.doc_id: r for r in exact.exact_duplicates(spark, path, state).collect()}
    assert again[3].keep_id == -1 and again[3].group_size == wanted[3][1] + 1


def test_a_second_load_reads_files_with_old_times(spark, scratch):
    path, state = os.path.join(scratch, "docs.parquet"), os.path.join(scratch, "state")
    rows = lambda *r: spark.createDataFrame(r, "doc_id long, text string").coalesce(1)
    rows((1, "one text")).write.parquet(path)
    assert exact.exact_duplicates(spark, path, state).count() == 1
    before = set(os.listdir(path))
    rows((2, "one text"), (3, "another text")).write.mode("append").parquet(path)
    for name in set(os.listdir(path)) - before:
        os.utime(os.path.join(path, name), (10**9, 10**9))
    found = {r.doc_id: r.group_size for r in exact.exact_duplicates(spark, path, state).collect()}
    assert found == {1: 2, 2: 2, 3: 1}


def test_shared_lines_stay_once(docs, empty):
    assert lines.drop_repeated_lines(empty).count() == 0
    texts = _texts()
    shared = texts[40].split("\n")[-1]
    kept = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert len(kept) == len(texts) and [i for i, t in kept.items() if t and shared in t] == [40]
    assert kept[10] == texts[10] and kept[texts.index(None)] is None


@pytest.mark.parametrize("size", [100, 10_000])
def test_varying_words_do_not_hide_a_template(spark, size):
    rng = random.Random(5)
    rows = [
        (i, f"This story was sent to us by name{_letters(rng)} from city{_letters(rng)} for all our readers")
        for i in range(size)
    ]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("lines_dropped = 1").count() == size - 1


def test_rows_of_numbers_go_only_as_copies(spark):
    rows = [(i, f"{i} {i * 7} {i * i}") for i in range(50)] + [(100 + i, "12 ounces 13 14") for i in range(4)]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in found.where("lines_dropped > 0").collect()} == {101, 102, 103}


def test_two_documents_share_equal_or_long_lines(spark):
    rng = random.Random(6)
    long = [_letters(rng) for _ in range(60)]
    texts = [
        "one short line", "one  short line", "one short word",  # equal but for white space; another
        " ".join(long), " ".join([*long[:-1], "end"]),  # long, one word varies
        "only the last word differs here", "only the last word differs there",
    ]
    found = lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id for r in found.where("lines_dropped > 0").collect()} == {1, 4}


def _letters(rng):
    """One of 1,000 words without a digit."""
    return "".join(rng.choice("abcdefghij") for _ in range(3))


def test_passages_equal_brute_force(docs, empty):
    assert substrings.drop_repeated_passages(empty).count() == 0
    seen, wanted = {}, {}
    for i, text in enumerate(_texts()):
        body = (text or "").encode()
        gone = set()
        for at in range(len(body) - 49):
            if seen.setdefault(body[at : at + 50], i) < i:
                gone.update(range(at, at + 50))
        wanted[i] = bytes(b for at, b in enumerate(body) if at not in gone)
    assert {r.doc_id: bytes(r.kept) for r in substrings.drop_repeated_passages(docs).collect()} == wanted


def test_classifier_learns_and_survives_no_labels(spark, docs):
    rng = random.Random(1)
    good = [" ".join(rng.choice(WORDS) for _ in range(80)) for _ in range(150)]
    rows = [(i, t if i % 2 else t.upper().replace(" ", "## "), i % 2) for i, t in enumerate(good)]
    measured = classifier.with_statistics(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    model = classifier.train(measured.where("doc_id < 100"))
    found = classifier.scored(measured.where("doc_id >= 100"), model).collect()
    assert np.mean([(r.score > 0.5) == bool(r.label) for r in found]) > 0.9
    blank = classifier.train(measured.where("doc_id < 0"))
    assert {r.score for r in classifier.scored(classifier.with_statistics(docs), blank).collect()} == {0.5}


def test_archives_round_trip(spark, scratch):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é" * 3000, "x\r\n\r\ny"]
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://a.b/{i} \n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    written = archives.write_archives(archives.with_revisits(pages), scratch)
    paths = spark.createDataFrame(written.collect(), "archive string")
    found = {int(r.page): r for r in archives.read_records(archives.archive_index(paths)).collect()}
    for i, h in enumerate(html):
        body = (h or "").encode()
        last = max(k for k, other in enumerate(html) if (other or "") == (h or ""))
        assert (found[i].payload_bytes, found[i].refers_to) == (len(body), None if last == i else str(last))
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert last != i or bytes(found[i].payload) == body


def test_packing_keeps_every_token(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    assert packing.pack(empty, path).count() == 0
    pieces = packing.pack(docs, path).collect()
    for i, text in enumerate(_texts()):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 4096


def test_cuts_cost_least():
    rng = np.random.default_rng(2)
    places = np.unique(rng.integers(1, 60, 12))
    places = np.unique(np.r_[places, np.arange(8, 60, 8)])
    costs = rng.integers(0, 9, len(places))
    best = {0: 0}
    for place, cost in zip(places, costs, strict=True):
        best[place] = min(v + 16 - (place - p) for p, v in best.items() if place - p <= 16) + cost
    cuts = packing.choose_cuts(places, costs, 16)
    total = sum(costs[cuts]) + sum(16 - np.diff(places[cuts], prepend=0))
    assert total == best[places[-1]]


def test_trie_finds_its_keys_only():
    rng = np.random.default_rng(4)
    keys = np.unique(np.r_[rng.integers(0, 2**63, 500), (7 << 40) + rng.integers(0, 10**6, 5000)].astype(np.uint64) * np.uint64(2))
    level = language_model.EliasFano(language_model.EliasFano.parts(keys))
    assert (level.find(keys) == np.arange(len(keys))).all() and (level.find(keys + np.uint64(1)) == -1).all()


def test_a_part_knows_what_follows_its_pairs(scratch):
    key = lambda a, b, c: (a << 2 * language_model.BITS) + (b << language_model.BITS) + c
    keys = np.array([key(5, 6, 4), key(5, 6, 7), key(5, 8, 7), key(9, 4, 4)], dtype=np.uint64)
    counts = np.full(10, 20)
    language_model.write_part(f"{scratch}/one", keys, np.array([3, 1, 2, 9]), counts)
    part = language_model.Part(f"{scratch}/one")
    known, value = part.after_two(np.array([key(5, 6, 4), key(5, 8, 4), key(9, 4, 4), key(4, 4, 4)], dtype=np.uint64))
    assert known.tolist() == [True, False, True, False]
    assert 10**value == pytest.approx([2.25 / 4, 0.75 / 2, 8.25 / 9, 1], rel=1e-3)
    known, value = part.after_one(np.array([key(0, 5, 6), key(0, 6, 5)], dtype=np.uint64))
    assert known.tolist() == [True, False] and 10 ** value[0] == pytest.approx(3.25 / 20, rel=1e-3)


@pytest.mark.parametrize("limit", [language_model.WORDS, 12, 0])
def test_model_counts_and_scores(docs, empty, limit):
    assert language_model.score_texts(empty, F.lit(True)).count() == 0
    assert {r.n_known for r in language_model.score_texts(docs, F.lit(False)).collect()} == {0}
    tokens = lambda text: (text or "").encode().lower().split() + [b"\n"]
    texts = _texts()
    counts = Counter(w for i, t in enumerate(texts) if i % 3 for w in tokens(t))
    total = sum(counts.values())
    found = language_model.score_texts(docs, F.col("doc_id") % 3 != 0, limit=limit).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for row in found:
        own = tokens(texts[row.doc_id])
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (row.n_tokens, row.n_known) == (len(own), sum(w in counts for w in own))
        assert row.train_tokens == total and row.base_score == pytest.approx(base, rel=1e-5) and row.score <= 0


def test_scores_use_every_sequence_up_to_three_words(docs):
    texts = [["before", "start", *(t or "").encode().lower().split(), b"\n"] for t in _texts()]
    learnt = [t for d, t in enumerate(texts) if d % 3]
    n = Counter(tuple(t[i : i + k]) for t in learnt for k in (1, 2, 3) for i in range(len(t) - k + 1))
    followers = Counter(found[:-1] for found in n)
    words = [v for k, v in n.items() if len(k) == 1 and k[0] not in ("before", "start")]
    unseen = max(words.count(1), 1) / (sum(words) + 1)

    def chance(words_before, word):
        sequence = (*words_before, word)
        if not words_before:
            return n[sequence] / sum(words) * (1 - unseen) if n[sequence] else unseen
        if n[sequence]:
            return (n[sequence] - 0.75) / n[words_before]
        left = 0.75 * followers[words_before] / n[words_before] if n[words_before] else 1
        return left * chance(words_before[1:], word)

    for row in language_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect():
        own = texts[row.doc_id]
        wanted = sum(np.log10(chance(tuple(own[i - 2 : i]), own[i])) for i in range(2, len(own)))
        # Each of up to three stored logarithms is rounded to a step.
        assert row.score == pytest.approx(wanted, abs=len(own) / language_model.STEPS + 1e-4)


def test_stages_keep_columns_with_names_of_their_own(spark):
    # Made-up documents whose extra columns are named like helpers of the stages.
    rng = random.Random(4)
    names = ["kept", "lines", "_id", "key", "shard", "start", "ring", "rounds", "size", "bits", "a.b"]
    text = lambda: "\n".join(" ".join(_letters(rng) for _ in range(30)) for _ in range(4))
    rows = [(i, text(), "en", f"s{i % 2}", 0, *[f"{n} {i}" for n in names]) for i in range(12)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame(rows, schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, "")
        assert found.columns == docs.columns, name
        docs = spark.createDataFrame(found.collect(), schema)
        assert docs.count() >= 12, name
        assert all(r[5 + i] == f"{n} {r.doc_id}" for r in docs.collect() for i, n in enumerate(names)), name
