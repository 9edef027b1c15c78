"""Chat formatting read back, main text of pages, and vector search against brute force, with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from comptoir.llm import chat, neighbours, pages


def test_formatted_turns_read_back_and_only_answers_are_learned(spark):
    # Made-up turns whose texts look like template marks and escapes.
    texts = ["\\", "<|end|>", "<\\|and|>", "<", "|x", "\\\\<|", "", None, "a\nb"]
    rows = [(k, i, role, t) for k in range(len(texts)) for i, (role, t) in enumerate(
        [("system", "s"), ("user", texts[k]), ("assistant", texts[k]), ("assistant", "ok<"), (None, "<|role|>"), ("assistant", texts[-k])])]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.format_conversations(turns.repartition(4))
    read = found.select("conv_id", "formatted", "segments", chat.turns_in(F.col("formatted")).alias("turns")).collect()
    for r in read:
        own = [(role or "", t or "") for k, _, role, t in rows if k == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == own
        assert "".join(s["text"] for s in r["segments"]) == r["formatted"]
    digests = chat.digest_conversations(found).collect()
    for r in digests:
        assert r["loss_chars"] == sum(len(t or "") for k, _, role, t in rows if k == r["conv_id"] and role == "assistant")
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><a href=x>Menu</a></nav>
      <div class="cookie-notice">We use cookies on this site and you can read about it in the terms of the site.</div>
      <main><h1>A &amp; B</h1><p>Short.<p>The  cat\nis on the <b>mat</b> and it was in a box of the kind that is found in the house.</p>
      <form><input><p>name</p></form><script>var t = "</p>";</script><section id="comments"><p>I was there and it is as he said, so the
      text is right in all that it says.</p></section></main><aside>x</aside><footer>(c)</footer></body>"""
    rows = [(1, page, "old"), (2, None, "old"), (3, "", None), (4, "<p>", None), (5, "<p>only &lt;p&gt; words", None)]
    found = pages.extract(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {
        1: "A & B\nShort.\nThe cat is on the mat and it was in a box of the kind that is found in the house.", 2: "", 3: "", 4: "",
        5: "only <p> words"}
    assert all(r["n_chars"] == len(r["text"]) for r in found)


def test_layouts_named_after_furniture_keep_their_article():
    # Made-up pages.
    text = "The cat is on the mat and it was in a box of the kind that is found in the house."
    side = '<div class="sidebar"><p>It is one of the things that you can read on the site, in the box on the side.</p></div>'
    for name in ("content has-sidebar", "no-sidebar", "no-comments", "header-layout", "related"):
        for article in (f"<p>{text}</p><p>{text}</p>", f"<article><p>{text}</p><p>{text}</p></article>"):
            assert pages.main_text(f'<body><div class="{name}">{article}{side}</div></body>') == f"{text}\n{text}"
    assert pages.main_text(f'<div class="share"><main><p>{text}</p></main></div>{side}{side}') == text


def test_short_blocks_beside_links_go_with_them():
    # A made-up page of plain divs.
    text = "The cat is on the mat and it was in a box of the kind that is found in the house."
    links = "<div><a href=x>Home</a> <a href=y>News</a></div>"
    page = f"{links}<div>Log in</div>{links}<h1>Cats</h1><div>{text}</div><div>By A. B.</div><div>{text}</div>{links}<div>All rights reserved</div>"
    assert pages.main_text(page) == f"Cats\n{text}\nBy A. B.\n{text}"


@pytest.mark.parametrize("relax, least", [(1.0, 1.0), (2.0, 0.9)])
def test_nearest_vectors_equal_brute_force(spark, relax, least):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(20, 8))
    points = np.float32(centres[rng.integers(0, 20, 3_000)] + 0.3 * rng.normal(size=(3_000, 8)))
    points[100:160] = points[100]  # one vector many times
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5_000, None), (5_020, [0.0] * 8), (5_040, [float("nan")] * 8), (5_060, [1.0, None]), (None, [1.0] * 8), (5_080, [1.0, 2.0]), (0, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, relax=relax).toPandas()
    exact, hits = points.astype(float), 0
    for q in range(0, 3_000, 20):
        scores = (exact * exact[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(len(scores)), -scores))[:20]
        own = found[found.query_id == q].sort_values("rank")
        hits += len(set(best) & set(own.vec_id))
        assert relax > 1 or list(own.vec_id) == list(best)
    assert hits >= least * 150 * 20 and not set(found.query_id) - set(range(0, 3_000, 20))
