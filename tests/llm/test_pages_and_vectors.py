from __future__ import annotations

import io

import numpy as np
import pytest

from panelcast.llm import url_filter, vector_links, warc
from panelcast.llm.components import connected_components


def test_url_rules_match_a_plain_lookup(spark):
    urls = [
        None, "", "no scheme", "http://", "http://NET", "http://a.net/", "https://Example.NET/en/1?x#y", "http://notexample.net/en/",
        "http://example.com/de", "http://www.example.com/de/a", "http://example.com/fr", "http://x.org/fr/", "http://x.org?/fr/",
        "ftp://a://b/c", "http://org/fr/#", "http://" + "a." * 5_000 + "net/x",
    ]
    pages = spark.createDataFrame([(i % 9, u, "x") for i, u in enumerate(urls * 2)], "page_id int, url string, rule string")
    blocked, allowed = ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]

    def expected(url):
        rest = url.partition("://")[2] if url and "://" in url else ""
        host = rest
        for mark in "/?#":
            host = host.partition(mark)[0]
        path = rest[len(host) :].partition("?")[0].partition("#")[0]
        host = host.lower()
        fit = [r for r in blocked + allowed if f".{host}".endswith("." + r[: r.index("/")]) and path.startswith(r[r.index("/") :])]
        rule = max(fit, key=len, default=None)
        return host, path, rule, "block" if rule in blocked else "allow"

    rows = url_filter.judged(pages, blocked, allowed).collect()
    assert len(rows) == len(urls) * 2
    for row in rows:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == expected(row["url"])
    assert url_filter.judged(pages, [], []).filter("verdict = 'allow'").count() == len(urls) * 2
    assert url_filter.judged(pages.limit(0), blocked, allowed).count() == 0


def test_the_cascade_is_exact_over_its_universe(spark):
    listed = [f"k{i}" for i in range(0, 3_000, 30)]
    universe = spark.range(3_000).selectExpr("concat('k', id) as key")
    levels = url_filter.cascade(listed, universe, 3_000)
    assert len(levels) > 1
    found = universe.filter(url_filter.listed_in(levels, universe["key"]))
    assert sorted(row[0] for row in found.collect()) == sorted(listed)


def test_archives_read_back(spark):
    pages = spark.createDataFrame(
        [(1, "http://a", "same"), (2, "http://b\r\nX: y", "same"), (3, None, "same"), (4, "u", None), (5, "u", ""), (6, "u", "é" * 200_000),
         (7, "u", "twice"), (7, "u", "twice"), (None, "u", "single"), (None, "u", "same")],
        "page_id long, url string, html string",
    )
    rows = warc.archived_pages(pages).collect()
    texts = {1: "same", 2: "same", 3: "same", 4: "", 5: "", 6: "é" * 200_000, 7: "twice"}
    assert len(rows) == 10
    for row in rows:
        if row["page_id"] is not None:
            data = texts[row["page_id"]].encode()
            assert (row["payload_bytes"], row["payload_digest"]) == (len(data), warc.digest(data))
    refers = {(row["page_id"], row["record_type"], row["refers_to"]) for row in rows}
    assert refers == {
        (1, "revisit", 3), (2, "revisit", 3), (3, "response", None), (4, "revisit", 5), (5, "response", None),
        (6, "response", None), (7, "response", None), (None, "response", None), (None, "revisit", 3),
    }
    assert warc.archived_pages(pages.limit(0)).count() == 0


def test_the_reader_notices_damage():
    good = warc.record(1, "http://a", b"payload", None, "2024-01-01T00:00:00Z")
    (member,) = warc.members(io.BytesIO(good), chunk=7)
    assert warc.parse(member)[2] == b"payload"
    with pytest.raises(ValueError, match="does not match"):
        warc.parse(member.replace(b"payload\r\n", b"pAyload\r\n"))
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.members(io.BytesIO(good[:-9])))


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 64))
    rows = []
    for i in range(400):
        vector = centres[i % 30] + rng.normal(size=64) * rng.choice([0.05, 0.28, 0.4])
        rows.append((i, vector.astype("float32").tolist(), int(i % 3)))
    rows += [(400 + i, rows[5][1], rows[5][2]) for i in range(20)]
    label = {r[0]: r[2] for r in rows}
    units = np.array([r[1] for r in rows], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.93) & (np.array([*label.values()])[:, None] == np.array([*label.values()]))
    np.fill_diagonal(linked, False)
    root = np.arange(len(rows))
    for _ in range(len(rows)):
        after = np.minimum(root, np.where(linked, root, len(rows)).min(axis=1))
        if (after == root).all():
            break
        root = after
    odd = [(900, None, 1), (901, [0.0] * 64, 1), (902, [None] + [1.0] * 63, 1), (903, [float("nan")] * 64, 1), (904, rows[0][1], None),
           (905, [1.0], 0), (906, [2.0], 0), (907, [], 0), (None, rows[0][1], 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    for tile in (1_024, 16):
        got = {row["vec_id"]: row for row in vector_links.linked_vectors(vectors, tile=tile).collect()}
        assert [got[i]["n_links"] for i in range(len(rows))] == linked.sum(axis=1).tolist()
        assert [got[i]["component_id"] for i in range(len(rows))] == root.tolist()
        assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (900, 901, 902, 903, 904, 907))
        assert (got[905]["n_links"], got[906]["component_id"]) == (1, 905)
    assert vector_links.linked_vectors(vectors.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(7, 7), (None, 3), (9, None)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert got == {i: 100 for i in range(100, 161)} | {i: 5 for i in (5, *range(200, 260))}
