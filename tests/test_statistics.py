"""Histograms, density, term statistics and scoring against plain-Python versions."""

from __future__ import annotations

import collections
import glob
import math

import numpy as np
import pytest
import regex

from textlens.operators import scoring as SC
from textlens.plans import cleaning, corpus, scoring
from textlens.schemas import TABLES
from textlens.sources.tables import spread_by_key
from tests import brute

WORD = regex.compile(r"\w[\w']*")


@pytest.fixture(params=["small", "odd"])
def tables(request, sf_small, odd_dir):
    return sf_small if request.param == "small" else odd_dir


def test_length_histogram(spark, tables):
    lengths = [len(t) for t in brute.complete(tables).safe_text]
    want, _ = brute.length_histogram(lengths)
    got = corpus.length_histogram(spark, tables).orderBy("bin").collect()
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g["bin"] == w[0] and g["count"] == w[3]
        assert g["lower"] == pytest.approx(w[1]) and g["upper"] == pytest.approx(w[2])
    assert sum(g["count"] for g in got) == len(lengths)


def test_length_density(spark, tables):
    lengths = [len(t) for t in brute.complete(tables).safe_text]
    _, k = brute.length_histogram(lengths)
    want = brute.length_density(lengths, k)
    got = corpus.length_density(spark, tables).orderBy("point").collect()
    assert len(got) == 200
    for g, w in zip(got, want):
        assert g["length_value"] == pytest.approx(w[1])
        assert g["density"] == pytest.approx(w[2], rel=1e-9, abs=1e-15)
        assert g["expected_count"] == pytest.approx(w[3], rel=1e-9, abs=1e-12)


def test_histograms_of_constant_and_empty_input(spark):
    from textlens.operators import histograms as H
    const = spark.createDataFrame([(5,)] * 4, "len int")
    rows = H.length_histogram(const)[0].collect()
    assert [(r["bin"], r["lower"], r["upper"], r["count"]) for r in rows] == [(1, 4.5, 5.5, 4)]
    assert H.length_density(const).count() == 0
    empty = spark.createDataFrame([], "len int")
    assert H.length_histogram(empty)[0].count() == 0
    vals = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "agreement double")
    bins = {r["bin"]: r["count"] for r in H.agreement_histogram(vals).collect()}
    assert bins[1] == 1 and bins[6] == 1 and bins[10] == 1 and sum(bins.values()) == 3


def test_approx_quantiles_within_error(spark, sf_small):
    lengths = np.sort([len(t) for t in brute.complete(sf_small).safe_text])
    n = len(lengths)
    for r in corpus.approx_length_quantiles(spark, sf_small).collect():
        p, v = r["p"], r["length"]
        assert v in set(lengths.tolist())
        assert (lengths <= v).sum() >= (p - 0.01) * n
        assert (lengths < v).sum() <= (p + 0.01) * n


def _words_without_possessive(text):
    out = []
    for w in WORD.findall(text):
        w = regex.sub(r"(?i)'s$", "", w)
        if w and not regex.fullmatch(r"\d+", w):
            out.append(w)
    return out


def test_term_weights(spark, tables):
    stop = set(brute.table(tables, "stop_words").word)
    spell = collections.Counter()
    for t in brute.complete(tables).safe_text:
        for w in _words_without_possessive(t):
            if w.lower() not in stop:
                spell[w] += 1
    keys = {w.lower() for w in spell}
    groups = collections.defaultdict(collections.Counter)
    for w, n in spell.items():
        k = w.lower()
        if k.endswith("s") and not k.endswith("ss") and k[:-1] in keys:
            groups[k[:-1]][w[:-1]] += n
        else:
            groups[k][w] += n
    rows = []
    for g in groups.values():
        word = sorted(g.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        rows.append((word, sum(g.values())))
    rows.sort(key=lambda r: (-r[1], r[0]))
    top = rows[:200]
    got = cleaning.term_weights(spark, tables).orderBy("rank").collect()
    assert [(r["word"], r["count"]) for r in got] == top
    assert got[0]["weight"] == 1.0


def test_collocations(spark, tables):
    stop = set(brute.table(tables, "stop_words").word)
    seqs = [[w.lower() for w in _words_without_possessive(t)] for t in brute.complete(tables).safe_text]
    uni = collections.Counter(w for s in seqs for w in s if w not in stop)
    pairs = collections.Counter((a, b) for s in seqs for a, b in zip(s, s[1:]) if a not in stop and b not in stop)
    big_n = sum(uni.values())

    def ll(k, n, x):
        return k * math.log(max(x, 1e-10)) + (n - k) * math.log(max(1 - x, 1e-10))

    want = {}
    for (a, b), k in pairs.items():
        c1, c2 = uni[a], uni[b]
        p, p1 = c2 / big_n, k / c1
        p2 = 0.0 if big_n == c1 else (c2 - k) / (big_n - c1)
        score = -2 * (ll(k, c1, p) + ll(c2 - k, big_n - c1, p) - ll(k, c1, p1) - ll(c2 - k, big_n - c1, p2))
        if score > 30:
            want[(a, b)] = (k, c1, c2, score)
    got = {(r["word1"], r["word2"]): (r["pair_count"], r["count1"], r["count2"], r["score"])
           for r in cleaning.collocations(spark, tables).collect()}
    assert set(got) == set(want)
    for key, (k, c1, c2, s) in want.items():
        assert got[key][:3] == (k, c1, c2) and got[key][3] == pytest.approx(s, rel=1e-9)


def _mask(text):
    pieces = text.split(" ")
    out = ["@user" if p.startswith("@") and len(p) > 1 else "http" if p.startswith("http") else p for p in pieces]
    return " ".join(out)


def _weights(sf_dir):
    w = brute.table(sf_dir, "scorer_weights").drop_duplicates()
    table = collections.defaultdict(lambda: [0.0, 0.0, 0.0])
    for term, c, v in zip(w.term, w.class_index, w.weight):
        table[term][c] += v
    return table


def _softmax(x):
    m = max(x)
    e = [math.exp(v - m) for v in x]
    return [v / sum(e) for v in e]


def test_score_sentiment(spark, tables):
    table = _weights(tables)
    bias = table.pop("[BIAS]")
    reqs = brute.table(tables, "score_requests").drop_duplicates("request_id")
    got = {r["request_id"]: r for r in scoring.score_sentiment(spark, tables).collect()}
    assert len(got) == len(reqs)
    for rid, text in zip(reqs.request_id, reqs.text):
        row = got[rid]
        if text is None:
            assert row["masked"] is None and row["predicted"] is None and row["scores"] is None
            continue
        masked = _mask(text)
        logits = list(bias)
        for tok in regex.findall(r"\S+", masked.lower()):
            w = table.get(tok)
            if w:
                logits = [a + b for a, b in zip(logits, w)]
        p = _softmax(logits)
        assert row["masked"] == masked
        assert row["logits"] == pytest.approx(logits, abs=1e-9)
        assert row["predicted"] == p.index(max(p))
        assert sum(row["scores"].values()) == pytest.approx(1.0)


def test_token_attribution_rows_and_values(spark, odd_dir):
    table = _weights(odd_dir)
    bias = table.pop("[BIAS]")
    got = collections.defaultdict(dict)
    for r in scoring.token_attribution(spark, odd_dir).collect():
        got[r["request_id"]][r["position"]] = (r["token"], r["attribution"])
    reqs = brute.table(odd_dir, "score_requests").drop_duplicates("request_id")
    for rid, text in zip(reqs.request_id, reqs.text):
        if text is None:
            assert rid not in got
            continue
        toks = regex.findall(r"\S+", _mask(text).lower())
        ws = [table.get(t, [0.0, 0.0, 0.0]) for t in toks]
        logits = [sum(col) for col in zip(bias, *ws)] if ws else list(bias)
        p = _softmax(logits)
        c = p.index(max(p))
        assert len(got.get(rid, {})) == len(toks)
        for i, (t, w) in enumerate(zip(toks, ws)):
            q = _softmax([a - b for a, b in zip(logits, w)])
            assert got[rid][i][0] == t
            assert got[rid][i][1] == pytest.approx(p[c] - q[c], abs=1e-9)


def test_hashtag_frequencies(spark, tables):
    excluded = {t.lower() for t in brute.table(tables, "hashtag_exclusions").tag}
    counts = collections.Counter()
    for t in brute.complete(tables).safe_text:
        for tag in regex.findall(r"#\S+", t):
            norm = regex.sub(r"""[#!"&',\-./:;?_`]""", "", tag).lower()
            if norm and norm not in excluded:
                counts[norm] += 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = cleaning.hashtag_frequencies(spark, tables).orderBy("rank").collect()
    assert [(r["tag"], r["count"]) for r in got] == want


def test_top_words_and_token_frequencies_agree(spark, sf_small):
    freq = cleaning.token_frequencies(spark, sf_small).orderBy("count", "word", ascending=[False, True]).limit(30)
    top = cleaning.top_words_after_cleaning(spark, sf_small).orderBy("rank")
    assert [tuple(r) for r in freq.collect()] == [(r["word"], r["count"]) for r in top.collect()]


def test_canonical_synonyms(spark, tables):
    groups = brute.table(tables, "synonym_groups")
    mapping = {v.lower(): c for v, c in zip(groups.variant, groups.canonical)}
    alts = "|".join(regex.escape(v) for v in sorted(mapping, key=lambda s: (-len(s), s)))
    pat = regex.compile(rf"(?i)(?<!\w)(?:{alts})(?!\w)")
    want = {}
    for tid, text in zip(*(brute.complete(tables)[c] for c in ("tweet_id", "safe_text"))):
        n = len(pat.findall(text))
        want.setdefault((tid, pat.sub(lambda m: mapping[m.group(0).lower()], text), n), 0)
    got = {(r["tweet_id"], r["text"], r["replacements"]) for r in cleaning.canonical_synonyms(spark, tables).collect()}
    assert got == set(want)


def test_scores_match_sums_of_token_weights(spark, sf_small):
    table = brute.table(sf_small, "scorer_weights").drop_duplicates(["term", "class_index"])
    weight = {(r.term, r.class_index): r.weight for r in table.itertuples()}
    # Made up: a weight table that has grown by many terms which no text holds.
    more = spark.range(20_000).selectExpr("concat('unseen ', id) term", "0 class_index", "9.0D weight")
    given = spark.createDataFrame(table[["term", "class_index", "weight"]])
    scored = SC.score_texts(scoring.requests(spark, sf_small), SC.LinearScorer(given.union(more))).collect()
    assert len(scored) == scoring.requests(spark, sf_small).count()
    for r in scored:
        if r.text is None:
            assert r.masked is None and r.logits is None and r.scores is None and r.predicted is None
            continue
        tokens = ["[BIAS]", *regex.findall(r"[^\p{White_Space}]+", r.masked.lower())]
        want = [sum(weight.get((t, c), 0.0) for t in tokens) for c in range(3)]
        assert r.logits == pytest.approx(want, abs=1e-9)
        assert r.predicted == r.logits.index(max(r.logits))

def test_scorer_accuracy_matches_brute_force(spark, sf_small):
    table = _weights(sf_small)
    bias = table.pop("[BIAS]")
    per_label = collections.defaultdict(lambda: [0, 0])
    for text, label in zip(*(brute.complete(sf_small)[c] for c in ("safe_text", "label"))):
        logits = list(bias)
        for tok in regex.findall(r"\S+", _mask(text).lower()):
            w = table.get(tok)
            if w:
                logits = [a + b for a, b in zip(logits, w)]
        p = _softmax(logits)
        truth = {-1.0: 0, 0.0: 1, 1.0: 2}.get(label, 0)
        for key in (label, None):
            per_label[key][0] += 1
            per_label[key][1] += int(p.index(max(p)) == truth)
    got = {r["label"]: (r["rows"], r["correct"]) for r in scoring.scorer_accuracy(spark, sf_small).collect()}
    assert got == {k: tuple(v) for k, v in per_label.items()}


def test_label_noise_candidates(spark, sf_small):
    table = _weights(sf_small)
    bias = table.pop("[BIAS]")
    rows = brute.complete(sf_small)
    want = collections.Counter()
    for tid, text, label in zip(rows.tweet_id, rows.safe_text, rows.label):
        logits = list(bias)
        for tok in regex.findall(r"\S+", _mask(text).lower()):
            w = table.get(tok)
            if w:
                logits = [a + b for a, b in zip(logits, w)]
        p = _softmax(logits)
        c = p.index(max(p))
        truth = {-1.0: 0, 0.0: 1, 1.0: 2}.get(label, 0)
        if c != truth and p[c] >= 0.9:
            want[(tid, text, label)] += 1
    got = {(r["tweet_id"], r["safe_text"], r["label"]): r["copies"]
           for r in scoring.label_noise_candidates(spark, sf_small).collect()}
    assert got == dict(want)


def _annotation_queue(spark, folder):
    posts, scorer = corpus.corpus(spark, folder), scoring.scorer(spark, folder)
    return SC.annotation_queue(scoring.requests(spark, folder), posts, scorer)


@pytest.mark.parametrize("query", [scoring.score_sentiment, _annotation_queue, scoring.topic_sentiment_trend,
                                   scoring.client_sentiment_summary])
def test_scoring_never_sorts_tokens(spark, sf_tiny, query):
    scored = query(spark, sf_tiny)
    lines = scored._jdf.queryExecution().executedPlan().toString().splitlines()
    generated = [i for i, line in enumerate(lines) if "Generate explode" in line or "Generate posexplode" in line]
    assert generated
    for i in generated:
        above = next(line for line in reversed(lines[:i]) if "Aggregate" in line or "- Sort" in line)
        assert "HashAggregate" in above


def test_scoring_a_request_without_an_id(spark):
    # Made up: one request has no id, one has no text and one has no known word.
    weights = spark.createDataFrame([("[BIAS]", 0, 0.5), ("bad", 0, 2.0), ("good", 2, 3.0)],
                                    "term string, class_index int, weight double")
    rows = spark.createDataFrame([(None, "good good"), (1, "bad"), (2, None), (3, "unknown"), (4, "")],
                                 "request_id long, text string")
    scored = {r.request_id: r.logits for r in SC.score_texts(rows, SC.LinearScorer(weights)).collect()}
    assert scored == {None: [0.5, 0.0, 6.0], 1: [2.5, 0.0, 0.0], 2: None, 3: [0.5, 0.0, 0.0], 4: [0.5, 0.0, 0.0]}


def test_large_scans_get_more_partitions_than_a_shuffle(spark, scratch):
    spark.range(1000).repartition(12).write.parquet(f"{scratch}/rows")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        rows = spark.read.parquet(f"{scratch}/rows")
        spread = spread_by_key(rows, "id")
        assert spread.rdd.getNumPartitions() == 4 * rows.rdd.getNumPartitions() > 8
        assert sorted(r.id for r in spread.collect()) == list(range(1000))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("query", [scoring.client_sentiment_summary, scoring.topic_sentiment_trend])
def test_summaries_read_requests_once(spark, sf_tiny, query):
    plan = query(spark, sf_tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [request_id") == 1


def test_predicted_classes_are_those_of_the_scores(spark):
    # Made up: one request has no id, one has no text and one has no known word.
    weights = spark.createDataFrame([("[BIAS]", 1, 0.5), ("bad", 0, 2.0), ("good", 2, 3.0)],
                                    "term string, class_index int, weight double")
    rows = spark.createDataFrame([(None, "a", "good bad good"), (1, "b", "bad"), (2, None, None), (3, "a", "unknown"), (4, "b", "")],
                                 "request_id long, client_id string, text string")
    scorer = SC.LinearScorer(weights)
    found = {tuple(r) for r in SC.predict_classes(rows, scorer).collect()}
    assert found == {(None, "a", 2), (1, "b", 0), (2, None, None), (3, "a", 1), (4, "b", 1)}
    assert found == {tuple(r) for r in SC.score_texts(rows, scorer).select("request_id", "client_id", "predicted").collect()}


def test_the_queue_of_a_large_table_is_dealt_into_more_parts(spark, scratch):
    # Made up: texts that differ in one number.
    tables = {
        "score_requests": spark.range(2000).selectExpr(
            "id as request_id", "'app' as client_id", "timestamp'2026-03-01' as sent_at", "timestamp'2026-03-01' as received_at",
            "concat('text ', id) as text").repartition(12),
        "labelled_tweets": spark.createDataFrame([("a", "text 7", 1.0, 1.0)], TABLES["labelled_tweets"]),
        "scorer_weights": spark.range(2000).selectExpr("string(id) as term", "0 as class_index", "id / 1000 as weight")}
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch}/{name}.parquet")
    settings = {"spark.sql.files.maxPartitionBytes": "1k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        assert scoring.annotation_queue(spark, scratch, f"{scratch}/queue").count() == 1999
        assert len(glob.glob(f"{scratch}/queue/part-*")) > 2 * int(usual)
        assert spark.conf.get("spark.sql.shuffle.partitions") == usual
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
