"""Boilerplate removal against a plain recount of each line's sites."""

from __future__ import annotations

from collections import defaultdict

from cohortlens.llm.line_dedup import remove_boilerplate


def test_lines_on_many_sites_go(spark):
    # invented pages: a footer on every site, a line on exactly the threshold, one just below
    body = "a long passage that only this page holds, number {} of them all, with words enough"
    rows = []
    for i in range(40):
        lines = [body.format(i), "  All rights reserved.", ""]
        lines += ["On five sites"] * (i < 5) + ["On four sites"] * (i < 4)
        rows.append((i, f"s{i % 20}", "\n".join(lines), "x"))
    rows += [(90, "s1", None, None), (91, None, "", None), (92, None, "On five sites", None),
             (93, "s2", "All rights reserved.", None), (0, "s0", rows[0][2], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_lines string")

    sites = defaultdict(set)
    for _, site, text, _ in rows:
        for line in (text or "").split("\n"):
            if site and line.strip():
                sites[line.strip()].add(site)
    expected = []
    for i, site, text, _ in rows:
        kept = None if text is None else "\n".join(
            x for x in text.split("\n") if len(sites[x.strip()]) < 5)
        expected.append((i, site, kept))

    out = remove_boilerplate(docs, min_sites=5)
    assert out.columns == ["doc_id", "source", "text", "n_lines", "n_removed"]
    got = [(r.doc_id, r.source, r.text) for r in out.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert remove_boilerplate(docs.filter("false")).count() == 0


def test_only_copies_stay_whole(spark):
    # invented pages: short ones under a long licence, longer ones under it, and an article on many sites
    licence = [f"licence paragraph {i} with its terms" for i in range(12)]
    article = [f"sentence {i} of the article that others copied" for i in range(20)]
    short = [[f"page {i}", *licence] for i in range(6)]
    long = [[f"long page {i} {'x' * 900}", *licence] for i in range(8)]
    whole = [["one line that was copied whole"]] * 6
    copied = [[*article[:i], f"edited {i}", *article[i + 1:]] for i in range(9)]
    pages = short + long + whole + copied
    docs = spark.createDataFrame([(i, f"s{i}", "\n".join(p)) for i, p in enumerate(pages)],
                                 "doc_id long, source string, text string")
    got = {r.doc_id: r.text for r in remove_boilerplate(docs, min_sites=5).collect()}
    expected = [p[0] for p in short + long] + ["\n".join(p) for p in whole + copied]
    assert [got[i] for i in range(len(pages))] == expected


def test_line_ends_of_either_kind(spark):
    # invented pages: the same footer, on half of the sites with CRLF
    ends = ["\n", "\r\n"]
    docs = spark.createDataFrame(
        [(i, f"s{i}", f"page {i} has words of its own{ends[i % 2]}\tThe footer{ends[i % 2]}") for i in range(16)],
        "doc_id long, source string, text string")
    assert {r.n_removed for r in remove_boilerplate(docs, min_sites=10).collect()} == {1}
