"""URL verdicts and vector links on small rows, checked against plain rules and brute force."""

import numpy as np

from lumenfold.llm import lattice_dedup, url_filter


def test_longest_rule_wins_and_the_rest_is_judged(spark):
    urls = [None, "no address", "https://EXAMPLE.org/es/1", "http://a.example.org/en/12?x=1", "http://example.org", "http://b.com/fr/#x", "ftp://notexample.org/es/", "http://x.net/a"]
    urls += [f"http://h{i}.com/{'fr' if i % 2 else 'de'}/{i}" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(spark, pages).select("page.page_id", "host", "path", "rule", "verdict").collect()}
    assert [got[i]["rule"] for i in range(8)] == [None, None, "example.org/es/", "example.org/en/1", None, "com/fr/", "org/", None]
    assert (got[2]["host"], got[3]["path"], got[0]["host"], got[1]["path"]) == ("example.org", "/en/12", "", "")
    assert {r["verdict"] for r in got.values()} == {"allow", "block"} and len(got) == len(urls)


def test_links_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 64))
    vectors = np.repeat(centres, 12, axis=0) + draw.normal(size=(144, 64)) * 0.12
    labels = [i % 3 if i % 11 else None for i in range(144)]
    rows = [(i, v.tolist(), x) for i, (v, x) in enumerate(zip(vectors, labels, strict=True))]
    rows += [(144, None, 1), (145, [0.0] * 64, 1), (146, [float("nan")] * 64, 1), (147, vectors[1].tolist(), 1)]
    got = {r["vec_id"]: r for r in lattice_dedup.similar_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    units = np.vstack([units, np.zeros((3, 64)), units[1:2]])
    labels += [1, 1, 1, 1]
    same = np.array([[a == b and a is not None for b in labels] for a in labels])
    links = (units @ units.T >= lattice_dedup.COSINE) & same & ~np.eye(148, dtype=bool)
    assert [got[i]["n_links"] for i in range(148)] == links.sum(axis=1).tolist()
    root = np.arange(148)
    for _ in range(148):
        root = np.array([min([root[i], *root[links[i]]]) for i in range(148)])
    assert [got[i]["component_id"] for i in range(148)] == root.tolist()
