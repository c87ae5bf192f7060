"""Operators on many rows together, against brute force. All texts and addresses are made up."""

import collections
import math

import numpy as np
from pyspark.sql import functions as F

from tariffline.llm.ball_tree import build_tree, largest_products, levels, upper_bounds, whole_numbers
from tariffline.llm.components import connected_components
from tariffline.llm.katz import discounts, score_texts
from tariffline.llm.set_join import find_links, keep_one_of_each_group, near_duplicate_groups
from tariffline.llm.url_rules import judge_urls, page_links


def joined(n, links):
    parent = list(range(n))

    def top(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return [top(i) for i in range(n)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (200, 201)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert collections.Counter(r.component for r in found.collect()) == {0: 41, 100: 60, 200: 2}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_join_what_all_pairs_join():
    r = np.random.default_rng(3)
    for trial in range(12):
        base, sets = [r.integers(0, 10**6, r.integers(1, 60)) for _ in range(5)], []
        for _ in range(70):
            s = base[r.integers(0, 5)].copy()
            k = int(len(s) * r.uniform(0, 0.35))
            s[r.permutation(len(s))[:k]] = r.integers(0, 10**6 if trial % 2 else 300, k)
            sets.append(np.unique(s))
        common = lambda a, b: len(np.intersect1d(a, b))
        pairs = [(i, j) for i in range(70) for j in range(i)
                 if 100 * (c := common(sets[i], sets[j])) >= 75 * (len(sets[i]) + len(sets[j]) - c)]
        assert joined(70, pairs) == joined(70, find_links(sets, 75))


def test_near_duplicates_stay_once(spark):
    words = [f"w{i}" for i in range(100)]
    near = [*words[:50], "other", *words[51:]]
    rows = [(5, " ".join(words)), (2, " ".join(near).upper()), (9, " ".join(words)), (7, " ".join(words[:40])), (11, "a b"),
            (12, "A  b"), (13, ""), (14, None), (None, "a b"), (15, "b a"), (9, " ".join(words))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("kept"))
    found = collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect())
    assert found == collections.Counter({(5, 96, 2): 1, (2, 96, 2): 1, (9, 96, 2): 2, (7, 36, 7): 1, (11, 1, 11): 1, (12, 1, 11): 1,
                                         (13, 0, 13): 1, (14, 0, 14): 1, (None, 1, None): 1, (15, 1, 15): 1})
    kept = keep_one_of_each_group(docs)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 7, 11, 13, 14, 15] and kept.columns == docs.columns
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_scores_are_a_katz_model(spark):
    r = np.random.default_rng(2)
    texts = [(i, " ".join(f"w{min(300, int(x))}" for x in r.zipf(1.4, 80))) for i in range(60)] + [(90, None), (91, "Never seen")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {x.doc_id: x for x in score_texts(docs, F.col("doc_id") < 40).collect()}
    split = lambda t: [*(t or "").lower().split(), ""]
    counts = collections.Counter(w for i, t in texts if i < 40 for w in split(t))
    total = sum(counts.values())
    for i, t in texts:
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in split(t))
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(split(t)), sum(counts[w] > 0 for w in split(t)), total)
        assert abs(found[i].base_score - base) < 1e-6 and found[i].score < 0
    held_out = [x for x in found.values() if 40 <= x.doc_id < 60]
    assert sum(x.score for x in held_out) > sum(x.base_score for x in held_out) - 0.02 * total
    # The same model written out with dictionaries; each context's probabilities add up to one.
    pairs = collections.Counter(p for i, t in texts if i < 40 for p in zip([None, *split(t)], split(t)))
    factors = lambda c: discounts(np.bincount(np.minimum(list(c.values()), 7), minlength=8).astype(float))
    less = lambda n, f: n * (f[n] if n <= 5 else 1)
    one, two, after = factors(counts), factors(pairs), collections.defaultdict(dict)
    for (a, b), n in pairs.items():
        after[a][b] = n
    freed = max(0.5, sum(n - less(n, one) for n in counts.values()))
    mass = sum(less(n, one) for n in counts.values()) + freed
    alone = lambda w: less(counts[w], one) / mass if w in counts else freed / mass

    def probability(a, b):
        room = sum(after[a].values()) + 0.5
        if b in after[a]:
            return less(after[a][b], two) / room
        rest = (1 - sum(less(n, two) for n in after[a].values()) / room) / (1 - sum(map(alone, after[a])))
        return (rest if after[a] else 1) * alone(b)

    for context in [None, "w1", "w2"]:
        assert abs(sum(probability(context, w) for w in [*counts, "unseen"]) - 1) < 1e-9
    for i, t in texts:
        assert abs(found[i].score - sum(math.log10(probability(a, b)) for a, b in zip([None, *split(t)], split(t)))) < 1e-6
    # Small buckets split the frequent contexts; the model stays the same.
    split_up = score_texts(docs, F.col("doc_id") < 40, bucket_bytes=500).collect()
    assert len(split_up) == len(texts) and all(abs(x.score - found[x.doc_id].score) < 1e-6 for x in split_up)
    untrained = score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert len(untrained) == len(texts) and all(x.n_known == x.train_tokens == 0 and x.score == 0 for x in untrained)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_products_equal_brute_force(spark):
    r = np.random.default_rng(4)
    rows = [(i, r.normal(size=8).tolist()) for i in range(300)]
    rows += [(300, rows[7][1]), (301, None), (302, [None] * 8), (303, [float("nan")] * 8), (304, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "id long, v array<double>").select("id", whole_numbers("v", 256).alias("vector"))
    found = {tuple(x) for x in largest_products(vectors, vectors.where("id % 10 = 0"), 5).collect()}
    exact = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows[:301]}
    expected = set()
    for q in range(0, 301, 10):
        best = sorted((-int(exact[q] @ v), i) for i, v in exact.items() if i != q)[:5]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert found == expected
    split_up = largest_products(vectors, vectors.where("id % 10 = 0"), 5, shard_rows=90, block_rows=7)
    assert {tuple(x) for x in split_up.collect()} == expected and split_up.count() == len(expected)
    assert largest_products(vectors.limit(0), vectors, 5).count() == 0


def test_balls_without_an_answer_stay_closed():
    r = np.random.default_rng(6)
    groups = r.integers(-900, 900, (16, 8))
    vectors = groups[np.repeat(np.arange(16), 128)] + r.integers(-9, 10, (2048, 8))
    order, centres, radii = build_tree(vectors)
    vectors, queries = vectors[order], vectors[::100]
    scores = queries @ vectors.T
    best = np.sort(scores, axis=1)[:, -5]
    upper = upper_bounds(queries, best, centres, radii)
    assert np.isfinite(upper).mean() < 0.5
    leaves = levels(2048)[-1]
    for (low, high), bound in zip(leaves, upper[:, -len(leaves):].T):
        assert (bound >= np.where(scores[:, low:high].max(axis=1) >= best, scores[:, low:high].max(axis=1), -np.inf)).all()


def test_decisions_reach_aliases(spark):
    canonical = '<LINK href="https://b.example.org/es/1" rel="canonical">'
    refresh = '<meta http-equiv="refresh" content="0; url=http://c.com/fr/x">'
    pages = spark.createDataFrame(
        [(1, "http://a.net/x?q=1", canonical), (2, "https://a.net/x#top", None), (3, "http://d.net/", refresh), (4, None, canonical),
         (5, "HTTP://B.Example.org/es/2", ""), (6, "no address", ""), (7, "http://xexample.org/es/", ""), (8, "http://e.net/1", canonical),
         (9, "http://e.net/1", refresh)], "page_id long, url string, html string").withColumn("host", F.lit("replaced"))
    found = {r.page_id: r for r in judge_urls(pages, page_links(pages)).collect()}
    # Pages 8 and 9 link a blocked and an allowed address, so all of their component is allowed.
    assert {i: (r.rule, r.verdict) for i, r in found.items()} == {
        1: (None, "allow"), 2: (None, "allow"), 3: (None, "allow"), 4: (None, "allow"), 5: ("example.org/es/", "block"),
        6: (None, "allow"), 7: ("org/", "allow"), 8: (None, "allow"), 9: (None, "allow")}
    found = {r.page_id: r for r in judge_urls(pages, page_links(pages.where("page_id < 8"))).collect()}
    assert (found[1].verdict, found[2].verdict, found[3].verdict, found[8].verdict) == ("block", "block", "allow", "allow")
    assert (found[5].host, found[5].path, found[6].host, found[6].path) == ("b.example.org", "/es/2", "", "")
