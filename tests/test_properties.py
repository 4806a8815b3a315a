"""Jobs without an exact SQL statement, checked against brute-force computations."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

import frames
from oalake.operators import history, queues
from oalake.plans import corpus
from oalake.plans import queues as queue_jobs
from oalake.plans.reference_sql import WORKS


def cesaro_share(counts, states, steps=20000):
    k = len(states)
    index = {s: i for i, s in enumerate(states)}
    m = np.zeros((k, k))
    for a, b, n in counts:
        m[index[a], index[b]] += n
    for i in range(k):
        if m[i].sum() == 0:
            m[i, i] = 1
    p = m / m.sum(axis=1, keepdims=True)
    v = np.full(k, 1 / k)
    acc = np.zeros(k)
    for _ in range(steps):
        acc += v
        v = v @ p
    return dict(zip(states, acc / steps))


def test_markov_share_matches_brute_force(spark):
    folder = frames.data_dir("sf0.01")
    got = {r.oa_status: r.share for r in queue_jobs.oa_status_markov_steady_state(spark, folder).collect()}
    counts = frames.duckdb_frame("select oa_status_before a, oa_status_after b, count(*) n from refresh_results "
                                 "where oa_status_before is not null and oa_status_after is not null group by 1, 2",
                                 folder)
    states = sorted(set(counts.a) | set(counts.b))
    want = cesaro_share(zip(counts.a, counts.b, counts.n), states)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for s in states:
        assert abs(got[s] - want[s]) < 1e-3


def test_markov_periodic_and_absorbing(spark):
    rows = [("a", "b")] * 3 + [("b", "a")] * 3 + [("c", "d")]
    df = spark.createDataFrame(rows, "oa_status_before string, oa_status_after string")
    got = {r.oa_status: r.share for r in queues.markov_steady_state(df).collect()}
    want = cesaro_share([(a, b, 1) for a, b in rows], ["a", "b", "c", "d"])
    for s in want:
        assert abs(got[s] - want[s]) < 1e-3
    assert abs(got["d"] - 0.5) < 1e-9 and abs(got["a"] - 0.25) < 1e-9


def union_find_clusters(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_issn_clusters_match_union_find(spark):
    folder = frames.data_dir("sf0.01")
    got = {r.issn: (r.cluster, r.size) for r in corpus.issn_clusters(spark, folder).collect()}
    works = frames.duckdb_frame(WORKS + "select journal_issn_l, journal_issns from works", folder)
    journals = frames.duckdb_frame("select issn, e_issn from doaj_journals", folder)

    def norm(x):
        if x is None or (isinstance(x, float) and np.isnan(x)):
            return None
        x = x.strip().upper()
        return x or None
    edges, vertices = [], set()
    for l, issns in zip(works.journal_issn_l, works.journal_issns):
        l = norm(l)
        entries = [norm(e) for e in issns.split(",")] if isinstance(issns, str) else []
        for v in [l] + entries:
            if v:
                vertices.add(v)
        edges += [(l, e) for e in entries if l and e]
    for a, b in zip(journals.issn, journals.e_issn):
        a, b = norm(a), norm(b)
        vertices.update(v for v in (a, b) if v)
        if a and b:
            edges.append((a, b))
    assert got == union_find_clusters(edges, vertices)


def test_chain_graph_settles(spark):
    from oalake.operators.graph import connected_components
    chain = [(f"v{i:03d}", f"v{i + 1:03d}") for i in range(60)]
    edges = spark.createDataFrame(chain, "src string, dst string")
    vertices = spark.createDataFrame([("lonely",)], "vertex string")
    got = {r.vertex: r.component for r in connected_components(vertices, edges).collect()}
    assert set(got.values()) == {"v000", "lonely"} and len(got) == 62


def test_delay_quantiles_rank_condition(spark):
    folder = frames.data_dir("sf0.01")
    got = corpus.approx_oa_delay_quantiles_by_publisher(spark, folder).collect()
    works = corpus.parse_work_records(spark, folder)
    from oalake.functions.publishers import corpus_publisher
    delays = works.select(corpus_publisher(F.col("publisher")).alias("p"),
                          F.datediff("first_oa_location.oa_date", "published_date").alias("d")) \
        .where("p is not null and d is not null").collect()
    by = {}
    for r in delays:
        by.setdefault(r.p, []).append(r.d)
    assert {r.publisher for r in got} == set(by)
    for r in got:
        values = sorted(by[r.publisher])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_previous_version_matches_plain_lag(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = set()
    for doi in ["hot"] * 300 + [f"d{i}" for i in range(40)]:
        rows.add((doi, base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20)), rnd.choice([True, False, None])))
    df = spark.createDataFrame(sorted(rows, key=str), "doi string, updated timestamp_ntz, is_oa boolean")
    got = history.with_previous(df, "doi", "updated", ["is_oa"]).select(
        "doi", "updated", F.col("prev.updated").alias("pu"), F.col("prev.is_oa").alias("po"))
    w = Window.partitionBy("doi").orderBy("updated")
    want = df.select("doi", "updated", F.lag("updated").over(w).alias("pu"), F.lag("is_oa").over(w).alias("po"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_publisher_rules_agree_across_engines(spark):
    import duckdb
    from oalake.functions.publishers import corpus_publisher, scrape_publisher
    from oalake.plans.reference_sql import CORPUS_CASE, SCRAPE_CASE
    words = ["Elsevier", "wiley", "SPRINGER", "Informa", "taylor", "Francis", "francis", "Oxford University Press",
             "Sage Publications", "sage publication", "MDPI", "mdpi", "IEEE", "Institute of Electrical and Electronics "
             "Engineers", "American Chemical Society", "IOP Publishing", "BMJ Publishing", "SciELO", "Hindawi Limited",
             "EDP Sciences", "Georg Thieme", "Walter de Gruyter", "Public Library of Science", "Press", "Group"]
    glue = [" ", "", "-", "_", "é", "1", " & ", ", ", "(", "ß"]
    rnd = random.Random(11)
    names = set()
    while len(names) < 400:
        parts = [rnd.choice(words) for _ in range(rnd.randint(1, 3))]
        text = rnd.choice(["", "Ö", "x", " "]) + rnd.choice(glue).join(parts) + rnd.choice(["", "s", "é", " BV", "_"])
        names.add(text)
    names = sorted(names)
    df = spark.createDataFrame([(n,) for n in names], "publisher string")
    got = {r.publisher: (r.c, r.s) for r in df.select(
        "publisher", corpus_publisher(F.col("publisher")).alias("c"), scrape_publisher(F.col("publisher")).alias("s"))
        .collect()}
    con = duckdb.connect()
    con.execute("create table p(publisher varchar)")
    con.executemany("insert into p values (?)", [(n,) for n in names])
    want = {p: (c, s) for p, c, s in con.execute(f"select publisher, {CORPUS_CASE}, {SCRAPE_CASE} from p").fetchall()}
    assert got == want
