"""Page texts, nearest vectors and rotated dialogues on small rows made for the tests."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from corpus import prose
from obsledger.llm.chat import rotate_perspectives
from obsledger.llm.page_text import common_lines, extract_text
from obsledger.llm.vector_search import best_of_each, nearest_vectors, visit_cells


def test_lines_shared_with_the_neighbour_go(spark):
    rng = random.Random(1)
    pages, expected = [], {}
    for n in range(20):
        host, body = f"h{n % 3}.test", [prose(rng, 20) for _ in range(3)]
        html = (f"<html><head><title>t</title></head><body><div>Site {host} menu</div><p>{body[0]}</p>"
                f"<p>{body[1]} &amp;\n <b>bold</b>&eacute;</p><script>x()</script><div>{body[2]}</div><div>Imprint of {host}</div></body></html>")
        pages.append((n, f"http://{host}/a/{n}", html))
        expected[n] = f"{body[0]} {body[1]} & boldé {body[2]}"
    pages += [(90, None, None), (91, "http://h0.test/z", ""), (92, "no url", "<p>alone</p"), (None, "http://x.test/", "just text")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {n: got[n] for n in expected} == expected
    assert (got[90], got[91], got[None]) == ("", "", "just text")
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_marked_articles_stay_whole(spark):
    html = "<body><nav>Menu</nav><article><h1>Head</h1><p>Same sentence.</p><div class='comments'>Hi</div></article><footer>F</footer></body>"
    pages = spark.createDataFrame([(n, f"http://h.test/{n}", html.replace("Head", f"Head {n}")) for n in range(3)], "page_id long, url string, html string")
    assert {r.text for r in extract_text(pages).collect()} == {f"Head {n} Same sentence." for n in range(3)}


def test_template_lines_in_articles_go_and_text_beside_teasers_stays(spark):
    rng = random.Random(4)
    pages, expected = [], {}
    for n in range(12):
        own, main = prose(rng, 20), prose(rng, 60)
        pages.append((n, f"http://a.test/{n:02}", f"<article><p>{own}</p><p>Recurs.</p><p>Share this article</p></article>"
                      if n < 4 else f"<article><p>{own}</p><p>Share this article</p></article>"))
        expected[n] = f"{own} Recurs." if n < 4 else own
        pages.append((100 + n, f"http://b.test/{n:02}", f"<div>Imprint</div><article><p>{own}</p></article><div>{main}</div>"))
        expected[100 + n] = f"{own} {main}"
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == expected


def test_comparing_pages_keeps_no_copy_of_their_texts(spark):
    rng = random.Random(6)
    rows = [(n, f"http://h.test/{n}", f"<div>Menu</div><p>{prose(rng, 3000)}</p>") for n in range(60)]
    rows += rows[5:8:2]

    def written():
        return sum(f.stat().st_size for f in Path(spark.conf.get("spark.checkpoint.dir")).rglob("*") if f.is_file())

    before = written()
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == sorted((n, html[len("<div>Menu</div><p>"):-len("</p>")]) for n, _, html in rows)
    assert written() - before < sum(len(html) for _, _, html in rows) / 4


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(12))] for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        found, rest = [a[n] for n in sorted(common_lines(a, b))], iter(b)
        assert len(found) == best[-1, -1] and all(x in rest for x in found)


def test_most_true_neighbours_are_found(spark):
    rng = np.random.default_rng(3)
    v = rng.normal(size=(1500, 16)) + rng.normal(size=(12, 16))[rng.integers(0, 12, 1500)]
    v[700:760] = v[700]
    rows = [(n, x.tolist()) for n, x in enumerate(v)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("label", F.lit(1)).withColumn("id", F.lit(2))
    got = nearest_vectors(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert len(got) == 75 * 20
    hits = 0
    for q in range(0, 1500, 20):
        mine = [r for r in got if r.query_id == q]
        scores = v @ v[q]
        order = [n for n in np.lexsort((np.arange(1500), -np.round(scores, 9))) if n != q][:20]
        hits += len({*order} & {r.vec_id for r in mine})
        assert [r.rank for r in mine] == [*range(1, 21)] and q not in {r.vec_id for r in mine}
        assert np.allclose([r.score for r in mine], [scores[r.vec_id] for r in mine])
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
    assert hits / len(got) > 0.9
    assert nearest_vectors(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert nearest_vectors(vectors.filter("vec_id < 3"), F.col("vec_id") % 20 == 0).count() == 2


def test_neighbours_are_found_among_vectors_of_all_lengths(spark):
    rng = np.random.default_rng(6)
    v = rng.normal(size=(3000, 24)) * rng.lognormal(0, 1.5, (3000, 1))
    vectors = spark.createDataFrame([(n, x.tolist()) for n, x in enumerate(v)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k=10).collect()}
    true = {(q, int(n)) for q in range(0, 3000, 20) for n in [n for n in np.argsort(-(v @ v[q])) if n != q][:10]}
    assert len(got) == len(true) and len(got & true) / len(true) > 0.95


def test_best_scores_take_the_first_of_equal_ones():
    scores = np.array([[1.0, 3, 3, 3, 2], [-np.inf, 1, -np.inf, -np.inf, -np.inf], [0, 0, 0, 0, 0]])
    assert [*zip(*(x.tolist() for x in best_of_each(scores, 2)))] == [(0, 1), (0, 2), (1, 1), (2, 0), (2, 1)]


def test_cells_come_in_order_of_summed_ratings():
    rng = np.random.default_rng(4)
    a, b = rng.random(6), rng.random(6)
    cells = visit_cells(a, b, np.ones((6, 6)), 36)
    sums = [a[i] + b[j] for i, j in cells]
    assert len({*cells}) == 36 and sums == sorted(sums, reverse=True)


def test_every_participant_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Frame"), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hé"), (1, 3, "ann", None), (1, 3, "ann", None),
             (2, None, None, "x"), (None, 1, "cy", "y")]  # made-up turns
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.participant): r for r in rotate_perspectives(turns).collect()}
    assert {*got} == {(1, "ann"), (1, "bob"), (2, "unknown"), (None, "cy")}
    said = lambda r: [r.text[s.start:s.start + s.length] for s in r.loss_spans]
    assert said(got[1, "ann"]) == ["Hi<|end|>", "<|end|>", "<|end|>"] and said(got[1, "bob"]) == ["Hé<|end|>"]
    assert "<|user name=bob|>" in got[1, "ann"].text and "<|system|>\nFrame" in got[1, "bob"].text
    assert rotate_perspectives(turns.limit(0)).count() == 0


def test_parts_of_a_long_dialogue_join_to_the_whole(spark):
    turns = [(1, 0, "system", "Främe")] + [(1, n, ("ann", "bob")[n % 2], f"Turn {n}") for n in range(1, 30)]
    turns += [(1, 30, "system", "Later"), (1, None, "cy", "No number"), (2, 25, "system", "Late start"), (2, 26, "di", "Hi")]  # made-up turns
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "7 AS part", "'x' AS frame")
    whole = rotate_perspectives(turns.filter("turn is not null")).collect()
    parts = rotate_perspectives(turns, part_turns=8).orderBy("part").collect()
    for row in whole:
        own = [p for p in parts if (p.conv_id, p.participant) == (row.conv_id, row.participant) and p.part < 2 ** 62]
        assert "".join(p.text[p.repeated:] for p in own) == row.text
        said = [p.text[s.start:s.start + s.length] for p in own for s in p.loss_spans]
        assert said == [row.text[s.start:s.start + s.length] for s in row.loss_spans]
    assert all(p.text.startswith("<|system|>\nFräme<|end|>") for p in parts if p.conv_id == 1)
    assert [p.repeated for p in parts if p.conv_id == 2] == [0]
    assert {p.participant for p in parts if p.part == 2 ** 62} == {"ann", "bob", "cy"}


def test_articles_are_found_in_misleadingly_named_elements(spark):
    layouts = {
        '<body class="no-sidebar"><p>Whole page.</p></body>': "Whole page.",
        '<div class="header-fixed"><p>All in one.</p></div>': "All in one.",
        '<article class="post comments-open"><p>Open to comments.</p></article>': "Open to comments.",
        '<form><div>Menu</div><main><p>Within a form.</p></main></form>': "Within a form.",
        '<article>A <span class="share">shared</span> word.</article>': "A shared word.",
        '<article>Text.<div class="comments"><article class="comment">Reply</article></div></article>'
        '<div class="related"><article>Teaser</article></div>': "Text.",
    }
    pages = spark.createDataFrame([(n, f"http://{n}.test/", html) for n, html in enumerate(layouts)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == dict(enumerate(layouts.values()))
