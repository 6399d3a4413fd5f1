"""Archives, URL rules and vector links against plain Python. All pages and vectors are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from sessionworks.llm import embedding_dedup, url_filter, warc
from sessionworks.operators.components import connected_components
from sessionworks.session import run_folder

PAGE = "page_id long, url string, html string, file string, digest string"


def pages_of(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], PAGE)


def test_archives_round_trip_through_the_index(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 3)
    long = "<p>né\r\n\r\n</p>" * 20
    rows = [(i, f"http://a{i % 3}.example/p{i % 5}", long if i % 4 == 0 else f"<b>{i}</b>") for i in range(40)]
    rows += [(50, None, None), (51, "no scheme", ""), (52, "http://x/\ny", long), (None, "http://x/", long), (53, "http://x/", "<i>" * 60_000)]
    pages, folder = pages_of(spark, rows), run_folder(spark, "archive-test")
    captures = warc.write_archives(pages, folder)
    index = warc.write_index(captures, folder, files=4)
    assert 1 < len(index) <= 4
    wanted = pages.select(warc.reversed_host_key(F.col("url")).alias("surt"), "page_id")
    found = {r.page_id: tuple(r)[1:] for r in warc.read_captures(warc.find_captures(wanted, index, folder), folder).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        revisit = html == long and page_id not in (0, None)
        kind = ("revisit", 0) if revisit else ("response", None)
        assert found[page_id] == (len(payload), hashlib.sha256(payload).hexdigest(), *kind)
    missing = spark.createDataFrame([("example,a0)/p0", 999), ("zzz", 1), ("", -5)], "surt string, page_id long")
    assert warc.find_captures(missing, index, folder).count() == 0
    monkeypatch.setattr(warc, "INDEX_FILES", 1)
    monkeypatch.setattr(warc, "FILE_LINES", 10)
    assert 1 < len(warc.write_index(captures, folder)) <= 5  # 45 captures
    empty = run_folder(spark, "archive-test")
    assert warc.write_index(warc.write_archives(pages_of(spark, []), empty), empty) == []


def test_url_rules_and_link_trust(spark):
    def link(*hosts):
        return "".join(f'<a class="x" href="https://{h}/p">x</a>' for h in hosts)

    rows = [
        (1, "http://Good.com/a?b#c", link("friend.org")),
        (2, "http://bad.net/es/", link("victim.org")),
        (3, "https://friend.org/x", ""),
        (4, "https://feeder.org", link("bad.net", "bad.net")),
        (5, "https://victim.org?x", None),
        (6, None, link("bad.net")),
        (7, "mailto:x", ""),
        (8, "x://www.example.com/en/1://y", ""),
        (9, "x://m.example.com/en/", ""),
        (10, "x://notcom/en/", ""),
    ]
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages_of(spark, rows), rules).collect()}
    assert found == {
        1: ("good.com", "/a", "com/", "allow"),
        2: ("bad.net", "/es/", "net/es/", "block"),
        3: ("friend.org", "/x", None, "allow"),
        4: ("feeder.org", "", None, "block"),
        5: ("victim.org", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("www.example.com", "/en/1://y", "www.example.com/en/", "allow"),
        9: ("m.example.com", "/en/", "example.com/en/", "block"),
        10: ("notcom", "/en/", None, "allow"),
    }
    assert url_filter.judge_urls(pages_of(spark, []), rules).count() == 0


def test_distrust_reaches_hosts_far_from_its_seed(spark):
    rows = [(0, "http://h0.net/", "")]
    for i in range(1, 16):
        back = f'<a href="http://h{i - 1}.net/">x</a>'
        rows += [(i, f"http://h{i}.net/", back), *((100 * i + k, f"http://h{i}-{k}.net/", back) for k in range(9))]
    found = url_filter.judge_urls(pages_of(spark, rows), [("block", "h0.net", "/")]).collect()
    assert {r.verdict for r in found} == {"block"} and 0 < min(r.distrust for r in found) < 1e-15


def test_ranks_of_a_ring_are_final(spark):
    links = [("a", "b", 1.0), ("b", "c", 0.5), ("b", "a", 0.5), ("c", "a", 1.0)]
    found = url_filter.personal_rank(
        spark.createDataFrame(links, "source string, target string, weight double"),
        spark.createDataFrame([("a", 1.0), ("b", 0.0)], "host string, seed double"),
    )
    moves = np.array([[0, 0.5, 1], [1, 0, 0], [0, 0.5, 0]])
    expected = np.linalg.solve(np.eye(3) - 0.85 * moves, [0.15, 0, 0])
    assert np.allclose([r.rank for r in found.orderBy("host").collect()], expected, rtol=1e-5)


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PIECE_ROWS", 16)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 16))
    vectors = [c + rng.standard_normal(16) * s for c in centres for s in (0, 0, 0.02, 0.05, 0.1)]
    vectors += [centres[0] + rng.standard_normal(16) * 0.03 for _ in range(60)]
    rows = [(i, v.astype("float32").tolist(), i % 2 if i < 60 else 0, "x") for i, v in enumerate(vectors)]
    same = rows[0][1]
    rows += [(200, None, 0, "x"), (201, [], 0, "x"), (202, [0.0] * 16, 0, "x"), (203, [float("nan"), *same[1:]], 0, "x")]
    rows += [(204, [None, *same[1:]], 0, "x"), (205, same, None, "x"), (206, same[:8], 0, "x"), (207, [float("inf"), *same[1:]], 0, "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, component string")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(df).collect()}
    good = [r for r in rows if r[0] < 200]
    unit = np.array([r[1] for r in good], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in good])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None])
    root = np.arange(len(good))
    for _ in good:
        root = np.where(near, root[None], len(good)).min(1)
    assert len(found) == len(rows)
    for i in range(len(good)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (near[i].sum() - 1, root[i], root[i] == i)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(200, 208))
    assert embedding_dedup.near_duplicate_vectors(df.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, 200 + i) for i in range(50)] + [(7, 7), (900, 901), (901, 900), (950, 950)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    expected = {i: 0 for i in range(101)} | {200 + i: 200 for i in range(50)} | {500: 200, 900: 900, 901: 900}
    assert found == expected


def test_hyperplanes_follow_the_rows():
    assert embedding_dedup.hash_tables(0) == embedding_dedup.hash_tables(5_000) == (24, 16)
    sizes = [embedding_dedup.hash_tables(10**n) for n in range(5, 13)]
    assert sizes == sorted(sizes)
    assert sizes[-1][1] == 31
    assert embedding_dedup.hash_tables(10**9, 0.6)[0] <= embedding_dedup.MOST_TABLES
    assert embedding_dedup.hash_tables(100, 1.0)[0] == 1


def test_tables_for_a_billion_vectors_still_find_planted_pairs(spark):
    rng = np.random.default_rng(9)
    first, other = rng.standard_normal((2, 400, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (other * first).sum(1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = 0.9801
    partner = cosine * first + (1 - cosine**2) ** 0.5 * other
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate([first, partner]))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    tables, hyperplanes = embedding_dedup.hash_tables(10**9)
    assert hyperplanes > 20
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(df, tables=tables, hyperplanes=hyperplanes).collect()}
    linked = sum(found[i + 400].component_id == i for i in range(400))
    assert linked >= 399
    assert sum(r.n_links for r in found.values()) == 2 * linked
