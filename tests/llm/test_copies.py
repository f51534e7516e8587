"""Repeated lines, near copies and near vectors, against brute force. All texts are made up for the test."""

import itertools
import random
import re

import numpy as np

from smogflow.llm.jaccard import link_documents
from smogflow.llm.line_dedup import drop_repeated_lines
from smogflow.llm.near_vectors import link_vectors
from smogflow.llm.top_k import search


def parts(nodes, links):
    """Smallest node that each one's links lead to."""
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def later_lines(docs, least):
    """Lines in a run of at least ``least`` words that an earlier place has too."""
    lines = {d: [(i, x.strip()) for i, x in enumerate((t or "").split("\n")) if x.strip()] for d, t in docs}
    places = [(d, k) for d in sorted(lines) for k in range(len(lines[d]))]
    gone = {d: set() for d in lines}
    for (d, k), (e, m) in itertools.product(places, places):
        if (e, m) < (d, k):
            n = 0
            while k + n < len(lines[d]) and m + n < len(lines[e]) and lines[d][k + n][1] == lines[e][m + n][1]:
                n += 1
            if sum(len(x.split()) for _, x in lines[d][k : k + n]) >= least:
                gone[d] |= {i for i, _ in lines[d][k : k + n]}
    return gone


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(5)
    docs = [(d, "\n".join(rng.choice(["x y", "z", "q w e", "r t  y u i", ""]) for _ in range(rng.randint(0, 10)))) for d in range(60)]
    docs += [(100, None), (101, docs[7][1]), (102, "one two three four five six seven")]
    rows = drop_repeated_lines(spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, runs int"), least=6).collect()
    gone, texts = later_lines(docs, 6), dict(docs)
    assert len(rows) == len(docs) and all(r.runs == 1 for r in rows)
    for r in rows:
        kept = None if texts[r.doc_id] is None else [x.strip() for i, x in enumerate(texts[r.doc_id].split("\n")) if x.strip() and i not in gone[r.doc_id]]
        assert (None if r.text is None else [x.strip() for x in r.text.split("\n") if x.strip()]) == kept
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeats_within_lines_match_brute_force(spark):
    rng = random.Random(9)
    passages = [[f"p{k}-{i}" for i in range(n)] for k, n in enumerate((5, 6, 9, 40, 90))]
    docs = [(200, None), (201, "a a a a a a a a a a")]
    for d in range(80):
        words = []
        for _ in range(rng.randint(1, 4)):
            passage = rng.choice(passages)
            start = rng.choice([0, 0, rng.randrange(len(passage))])
            words += [rng.choice("xyz") for _ in range(rng.randint(0, 3))] + passage[start : rng.choice([len(passage), len(passage) - 1])]
        docs.append((d, "".join(w + rng.choice([" ", " ", " ", "  ", "\n", "\n\n"]) for w in words)))
    for least in (6, 20):
        rows = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), least=least).collect()
        found, seen = {r.doc_id: r.text for r in rows}, set()
        for d, text in sorted(docs):
            words, gone = (text or "").split(), set()
            for i in range(len(words) - least + 1):
                window = tuple(words[i : i + least])
                gone |= set(range(i, i + least)) if window in seen else set()
                seen.add(window)
            assert (found[d] or "").split() == [w for i, w in enumerate(words) if i not in gone]


def test_near_copies_match_brute_force(spark):
    rng = random.Random(6)
    base = [" ".join(f"w{rng.randint(0, 400)}" for _ in range(n)) for n in (8, 30, 120, 300)]
    docs = [None, "", " \n ", "one two", "One TWO", "a b c d e", "a b c d e f"]
    for _ in range(90):
        words = rng.choice(base).split(" ")
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            words[rng.randrange(len(words))] = f"n{rng.randint(0, 5)}"
        docs.append(rng.choice(["{}", "{}\n", "Kopf {}"]).format(" ".join(words)))
    sets = {}
    for d, text in enumerate(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        width = min(5, len(words))
        sets[d] = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = parts(sets, links)
    rows = link_documents(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {d: (len(s), expected[d]) for d, s in sets.items()}


def vectors():
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * (0.03 if i % 3 else 0.2)).astype(np.float32).tolist(), i % 2) for i in range(240)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] + [1.0] * 15, 0), (904, rows[4][1], None), (905, rows[4][1], 0), (906, rows[4][1], 0)]
    return rows + odd


def test_near_vectors_have_exact_links(spark):
    rows = vectors()
    usable = [(i, np.array(v, float), label) for i, v, label in rows if v and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    links = [(a[0], b[0]) for a, b in itertools.combinations(usable, 2) if a[2] == b[2] and a[1] @ b[1] >= 0.98 * np.linalg.norm(a[1]) * np.linalg.norm(b[1])]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    counts = {i: sum(i in x for x in links) for i, _, _ in rows}
    assert len(found) == len(rows) and all(found[i].n_links <= n for i, n in counts.items())
    assert sum(r.n_links for r in found.values()) >= 0.95 * sum(counts.values()) > 0
    assert found[904].n_links == 0 and found[906].component_id == found[905].component_id <= 4
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_large_group_of_noisy_copies_is_linked(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(1000, 64))
    rows = np.concatenate((centres, centres + rng.normal(size=(1000, 64)) * 0.1, centres[0] + rng.normal(size=(1000, 64)) * 0.1))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum() - len(rows)
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>, label int")
    found = sum(r.n_links for r in link_vectors(table).collect())
    assert 0.99 * links <= found <= links


def test_search_is_exact_with_ties(spark):
    rows = spark.createDataFrame([r[:2] for r in vectors()], "vec_id long, embedding array<float>")
    found = search(rows.where("vec_id % 50 = 0 OR vec_id = 905"), rows).collect()
    whole = {i: [int(np.floor(256 * x)) for x in map(float, v)] for i, v, _ in vectors() if v and None not in v and np.isfinite(v).all()}
    expected = set()
    for q in (i for i in whole if i % 50 == 0 or i == 905):
        ranked = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)}
    assert {tuple(r) for r in found} == expected
