"""Small made-up corpora, odd rows included, against brute-force results."""

import hashlib
import itertools
import random
import re
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from orderlens.llm import (
    exact_dedup,
    host_quality,
    mixing,
    near_dedup,
    packing,
    passage_dedup,
    pseudonyms,
    simple8b,
    token_files,
    toxicity,
    warc,
)
from orderlens.llm.storage import saved
from orderlens.llm.suffix_automaton import SuffixAutomaton
from orderlens.llm.tokenizing import tokenizer_file
from orderlens.session import new_output_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def invented_text(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Copies, near copies, a shared passage, a very long text, empty texts and nulls."""
    rng = random.Random(5)
    base, passage = invented_text(rng, 120), invented_text(rng, 20)
    texts = [base] * 4 + [base.replace(" ", "  ", 1), base + " end", "Start " + base]
    texts += [f"{invented_text(rng, 70)} {passage} {invented_text(rng, 9)}" for _ in range(6)]
    texts += [None, "", " \n\t ", "one", "one two", invented_text(rng, 30_000), "x" * 50_000, "a b c d " * 40]
    texts += [invented_text(rng, rng.randrange(40, 200)) for _ in range(20)]
    rows = [(i, t, "en", [None, "a", "b", "http://C.org/x"][i % 4], 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS), {r[0]: r[1] or "" for r in rows}


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_groups(corpus):
    docs, texts = corpus
    keep = {t: i for i, t in texts.items()}
    sizes = Counter(texts.values())
    got = {tuple(r) for r in exact_dedup.exact_groups(docs.withColumnRenamed("lang", "key"), capacity=3).collect()}
    want = {(i, keep[t], sizes[t], keep[t] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in texts.items()}
    assert got == want
    assert {r.doc_id for r in exact_dedup.drop_exact_copies(docs).collect()} == set(keep.values())


def test_directory_splits_only_overfull_buckets():
    cells = exact_dedup.split_buckets({0: 5, 1: 5, 2: 1, 7: 1}, depth=3, capacity=6)
    assert sorted(cells) == [(0, 0), (1, 1), (2, 2), (3, 2), (4, 4), (5, 4), (6, 4), (7, 4)]


def test_quality_measures(corpus):
    docs, texts = corpus

    def expected(text):
        words = WORD.findall(text)
        triples = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if triples[tuple(words[i : i + 3])] > 1}
        return len(words), sum(map(len, words)), len(covered)

    rows = host_quality.measure(docs.select("doc_id", "text", "source")).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_repeat_words) for r in rows} == {i: expected(t) for i, t in texts.items()}


def test_bad_host_needs_stricter_rules(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, "short", "bad") for i in range(30)] + [(100, good, "bad"), (101, good + " $$$$$$$$$$", "bad")]
    rows += [(200 + i, good + " $$$$$$$$$$", "fine") for i in range(30)] + [(300, good + " $$$$$$$$$$", None)]
    kept = host_quality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in kept.collect()} == {100, 300, *range(200, 230)}


def test_limits_hold_in_good_hosts_and_tighten_with_failures(spark):
    good = " ".join(f"word{i}" for i in range(60))
    some, many = good + " " + "$" * 15, good + " " + "$" * 40
    rows = [(i, good, "fine") for i in range(40)] + [(40, some, "fine"), (41, many, "fine")]
    rows += [(100 + i, good if i % 3 else "short", "mixed") for i in range(42)] + [(142, some, "mixed"), (143, many, None)]
    kept = host_quality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in kept.collect()} == {*range(41), *(100 + i for i in range(42) if i % 3)}


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_groups(corpus, size, percent):
    docs, texts = corpus
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(text.lower())
        n = min(size, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = near_dedup.near_groups(docs, size, percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(i, len(sets[i]), g, g == i) for i, g in group.items()}


def test_every_odd_sketch_near_the_threshold_passes():
    rng = np.random.default_rng(3)
    for _ in range(200):
        both = rng.integers(0, 1 << 63, 1000, dtype=np.uint64)
        a, b = (near_dedup.odd_sketch(near_dedup.min_hashes(x)) for x in (both[:900], both[100:]))
        assert np.bitwise_count(a ^ b).sum() <= near_dedup.MAX_ODD_BITS


@pytest.mark.parametrize("crowded", [500, 1])
def test_repeated_passages(corpus, monkeypatch, crowded):
    docs, texts = corpus
    monkeypatch.setattr(passage_dedup, "CROWDED", crowded)
    first, want = {}, {}
    for i, text in texts.items():
        words = WORD.findall(text)
        keep = [True] * len(words)
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                keep[k : k + 13] = [False] * 13
        want[i] = (" ".join(w for w, k in zip(words, keep) if k), len(words), keep.count(False))
    got = passage_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == want


def test_automaton_gives_matching_statistics():
    rng = random.Random(2)
    for _ in range(100):
        known = [[rng.randrange(3) for _ in range(rng.randrange(1, 9))] for _ in range(4)]
        automaton = SuffixAutomaton()
        for sequence in known:
            automaton.add(sequence)
        runs = {tuple(s[i:j]) for s in known for i in range(len(s)) for j in range(i + 1, len(s) + 1)}
        asked = [rng.randrange(4) for _ in range(12)]
        longest = [max((n for n in range(1, e + 2) if tuple(asked[e + 1 - n : e + 1]) in runs), default=0) for e in range(12)]
        assert automaton.matches(asked) == longest


@pytest.mark.parametrize("top", [0, 1, 50, 50_000, 1 << 33, (1 << 60) - 1])
def test_simple8b_round_trip(top):
    rng = np.random.default_rng(1)
    for n in (0, 1, 59, 1023, 1024, 1025, 5000):
        values = rng.integers(0, top, n, dtype=np.uint64, endpoint=True)
        assert (simple8b.decode(*simple8b.encode(values), n) == values).all()


def test_token_files_round_trip(spark, corpus):
    from tokenizers import Tokenizer

    docs, texts = corpus
    odd = {1000: "a\x1cb !\x1d! \x85c", 1001: "  two  \n\n gaps ", 1002: "<|endoftext|> b<|endoftext|>"}
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(list(odd.items()), "doc_id long, text string"))
    path = new_output_dir(spark, "test_tokens")
    token_files.write_token_files(docs, path, tokenizer_file(), end_id=2)
    whole, start, want = Tokenizer.from_file(tokenizer_file()), 0, []
    for i, text in sorted((texts | odd).items()):
        ids = np.array([*whole.encode(text, add_special_tokens=False).ids, 2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(spark, path).collect())) == want


def test_archives_round_trip(spark):
    long, short = "é" * 20_000 + "\r\n\r\nWARC/1.1\r\n", "small"
    rows = [(1, "http://a b", long), (2, None, long), (3, "u", long), (4, "u", short), (5, "u", short), (6, "u", None), (7, "u", "")]
    path = new_output_dir(spark, "test_warc")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    want = set()
    for page, _, html in rows:
        data = (html or "").encode()
        old = 3 if html == long and page != 3 else None
        want.add((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if old else "response", old, True))
    assert set(map(tuple, warc.read_pages(spark, path).collect())) == want


def test_broken_segments_are_noticed():
    assert warc.join_segments([1, 2], [b"ab", b"c"], 3) == b"abc"
    assert warc.join_segments([1, 3], [b"ab", b"c"], 3) is None
    assert warc.join_segments([1], [b"ab"], 3) is None
    assert warc.from_chunks(b"5\r\nab") is None


def test_schedule_stays_within_one_block():
    shares = {"a": 7, "b": 2, None: 1, "c": 13}
    period, done = sum(shares.values()), Counter()
    for source, _, slot, release, deadline in mixing.edf_period(shares):
        assert release <= slot < deadline
        done[source] += 1
        assert all(abs(done[s] - (slot + 1) * n / period) < 1 for s, n in shares.items())


def test_periods_meet_every_deadline():
    rng = random.Random(8)
    for _ in range(200):
        n = rng.randrange(1, 12)
        shares = list(mixing.weight_shares({i: rng.random() ** rng.choice([1, 6]) + 1e-4 for i in range(n)}).values())
        blocks, placed = [rng.randrange(1, 60) for _ in shares], []
        for start, spans in mixing.periods(shares, blocks, rng.randrange(1, 40)):
            assert not placed or placed[-1][2] < start
            placed += mixing.edf_period({i: shares[i] for i in spans}, sum(shares), start, spans)
        assert all(release <= slot < deadline for _, _, slot, release, deadline in placed)
        assert sorted(x[:2] for x in placed) == [(i, k) for i, count in enumerate(blocks) for k in range(count)]


def test_small_weights_are_not_rounded_up(spark):
    docs = spark.range(40).selectExpr("id as doc_id", "if(id < 20, 'large', 'small') as source")
    placed = mixing.mix_sources(docs, {"large": 0.9999, "small": 0.0001}, block_rows=10).where("source = 'small'")
    assert sorted({(r.mix_block, r.mix_due) for r in placed.collect()}) == [(0, 10_000), (1, 20_000)]


def test_mixing_keeps_every_row(corpus):
    docs, texts = corpus
    placed = mixing.mix_sources(docs, block_rows=2).collect()
    assert {r.doc_id for r in placed} == set(texts) and len({(r.mix_slot, r.mix_row) for r in placed}) == len(texts)
    assert mixing.in_mixed_order(docs).columns == docs.columns


def test_boundaries_pad_least():
    rng = random.Random(1)
    for _ in range(30):
        lengths, buckets = sorted(rng.sample(range(1, 30), 7)), rng.randrange(1, 6)
        counts = [rng.randrange(1, 9) for _ in lengths]
        padded = lambda upper: sum(c * min(u for u in upper if u >= n) for n, c in zip(lengths, counts))
        best = min(padded([*cut, lengths[-1]]) for cut in itertools.combinations(lengths[:-1], buckets - 1))
        assert padded(packing.best_boundaries(lengths, counts, buckets)) == best


def test_batches_hold_every_token(spark):
    sizes = {1: 5, 2: 100, 3: 64, 4: 64, 5: 1, 6: 250}
    rows = packing.pack(spark.createDataFrame(list(sizes.items()), "doc_id long, n_tokens long"), 100, 3, 128).collect()
    assert {i: sum(r.n_tokens for r in rows if r.doc_id == i) for i in sizes} == sizes
    batches = Counter((r.bucket_tokens, r.batch) for r in rows)
    assert all(size * n <= 128 for (size, _), n in batches.items())


def test_batches_follow_the_mixture(spark):
    rows = [(i, "one two three", "en", "large" if i < 90 else "small", 13) for i in range(120)]
    mixed = mixing.in_mixed_order(spark.createDataFrame(rows, DOCS), {"large": 1, "small": 1})
    order = [r.doc_id for r in mixed.collect()]
    for docs in (mixed, saved(mixed, "test_mixture")):
        packed = corpus_pipeline.packing(spark, docs, "").orderBy("batch", "place").collect()
        assert [r.doc_id for r in packed] == order


def test_pseudonyms_keep_format_and_links(spark):
    # Invented personal data.
    texts = [
        "card 4041894974608795 mail jo.doe9@x.org day 2024-02-29",
        "4041-8949-7460-8795 JO.DOE9@x.org 70.123.182.155 +1 (988) 555-2485",
        "4041894974608796 2023-02-30 300.1.1.1 version 2.0.",
        None,
        "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    a, b, c, d, e = pseudonyms.pseudonymise(docs, "test").orderBy("doc_id").collect()
    assert [r.n_pseudonyms for r in (a, b, c, d, e)] == [3, 4, 0, 0, 0] and (c.text, d.text, e.text) == tuple(texts[2:])
    card = re.search(r"[0-9]{16}", a.text)[0]
    doubled = [int(x) * (2 - i % 2) for i, x in enumerate(card)]
    assert card != "4041894974608795" and sum(x - 9 * (x > 9) for x in doubled) % 10 == 0
    assert card == b.text[:19].replace("-", "") and a.text.split()[3] == b.text.split()[1].lower()


def test_dates_of_all_forms_get_pseudonyms(spark):
    # Invented dates.
    texts = ["born 03/25/1984.", "born 3/5/1984.", "born 1984/03/25.", "born 3/25/1984.", "born 1984-3-5.", "born 5.3.1984.", "born 13/32/1984."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    fresh = [r.text for r in pseudonyms.pseudonymise(docs, "test").orderBy("doc_id").collect()]
    assert [a != b for a, b in zip(texts, fresh)] == [True] * 6 + [False]
    assert re.fullmatch(r"born (0\d|1[0-2])/(1[3-9]|[23]\d)/\d{4}\.", fresh[0]) and re.fullmatch(r"born \d{4}/\d\d/\d\d\.", fresh[2])


def test_month_first_dates_are_permuted(spark):
    days = spark.range(81_000).selectExpr("id as doc_id", "date_add(date'1880-01-01', int(id)) as day").where("day(day) > 12 and year(day) < 2101")
    found = pseudonyms.pseudonymise(days.selectExpr("doc_id", "date_format(day, 'MM/dd/yyyy') as text"), "test")
    valid = found.where("day(try_to_timestamp(text, 'MM/dd/yyyy')) > 12")
    assert valid.select("text").distinct().count() == days.count()


def test_pseudonyms_are_a_permutation(spark):
    ids = spark.range(100).selectExpr("id as doc_id", "concat('123-45-', lpad(id, 4, '0')) as text")
    assert pseudonyms.pseudonymise(ids, "test").select("text").distinct().count() == 100


def test_toxic_spans(spark, no_docs):
    # Made-up words stand for insults.
    rng = random.Random(4)
    rows = [(i, invented_text(rng, 60, 3000) + (" you GRUBLOK! " if i % 4 == 0 else " ") + invented_text(rng, 30, 3000), int(i % 4 == 0)) for i in range(200)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(known.drop("toxic"), known.drop("text"))
    new = [(0, "w1 w2 Grublok, w3"), (1, "w1 w2 w3"), (2, ""), (3, None)]
    got = toxicity.tag(spark.createDataFrame(new, "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r.predicted for r in got] == [1, 0, 0, 0]
    assert [new[0][1][s.start : s.end] for s in got[0].spans] == ["Grublok"]
    assert toxicity.tag(no_docs, model).count() == 0


def test_stages_keep_one_row_of_each_text(spark, tmp_path):
    """Repeated rows, very long texts, and columns named like those the stages use inside."""
    rng = random.Random(9)
    texts = [invented_text(rng, 90, 5000) for _ in range(12)] + [invented_text(rng, 40_000, 50_000), "short", None]
    texts += [texts[0], texts[1] + " more"]
    rows = [(i, t, "en", ["a", None][i % 2], 0, i, f"f{i}", -i) for i, t in enumerate(texts)]
    rows += [rows[2], rows[2], rows[0], rows[12]]
    docs = spark.createDataFrame(rows, DOCS + ", _id long, kept string, key long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, ""), "test_stage")
        assert docs.columns == [*DOCS.replace(" long", "").replace(" string", "").split(", "), "_id", "kept", "key"]
        if name != "quality rules":
            assert docs.count() == docs.select("text").distinct().count()
    # 0 repeats as 15, and 16 is nearly 1; the short and the null text fail the rules.
    assert sorted(tuple(r) for r in docs.collect()) == sorted(set(rows) - {rows[0], rows[13], rows[14], rows[16]})
    packed = corpus_pipeline.packing(spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == {*range(1, 13), 15}


def test_passage_removal_leaves_no_shuffle_files_of_finished_steps(spark, corpus):
    folders = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    shuffled = lambda: {path.name for folder in folders for path in Path(folder).rglob("shuffle_*.data")}
    before = shuffled()
    left = passage_dedup.remove_repeats(corpus[0])
    until = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not shuffled() - before
    assert left.count() == len(corpus[1])


def test_stages_take_odd_and_empty_tables(spark, corpus, no_docs):
    for first in (corpus[0], no_docs):
        docs = first
        for name, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, "")
            if name != "packing":
                assert docs.columns == corpus[0].columns
        assert (docs.count() > 0) == (corpus[0] is first)
    assert passage_dedup.remove_repeats(no_docs).count() == 0
    assert near_dedup.near_groups(no_docs).count() == 0
