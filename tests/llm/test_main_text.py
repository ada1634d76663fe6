"""Main texts of small invented pages in several layouts, and the stretch search against all stretches."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tillwright.llm import main_text

FIRST = "Ships &amp; boats left the harbour at dawn, and nobody on the quay saw them go until the fog had lifted."
SECOND = "They came back a week later with full nets, torn sails and stories that grew longer every evening."
WANTED = "\n".join(["Harbour news", FIRST.replace("&amp;", "&"), SECOND, "The end."])
BODY = f"<h1>Harbour\n news</h1><p>{FIRST}<p>{SECOND.replace('full nets', '<b>full</b> <a href=x>nets</a>')}</p><p>The end.</p>"
MENU = "<ul>" + "".join(f"<li><a href='/{w}'>{w} page</a></li>" for w in "home news sport weather about".split()) + "</ul>"
CHATTER = "I was there that morning and I can tell you that it was nothing like this, not even close."

LAYOUTS = {
    "semantic": f"<header><h1>The Daily Gull</h1></header><nav>{MENU}</nav><main><article>{BODY}</article></main>"
                f"<aside><p>{CHATTER}</p></aside><footer><p>&copy; Gull. {CHATTER}</p></footer>",
    "divisions": f"<div class='site-header'>The Daily Gull, since 1890</div><div id=menu>{MENU}</div><div class='with-sidebar'>"
                 f"<div class='post'>{BODY}</div></div><div class='leftSidebar'>{CHATTER}</div>"
                 f"<div id='comments'><div><p>{CHATTER}</p></div><p>{CHATTER}</p></div>",
    "unnamed": f"<div>{MENU}</div><div><div>{BODY}</div></div><div>Terms and conditions</div>",
    "inside": f"<article><div class='ad'><p>{CHATTER}</p></div>{BODY}<form><p>{CHATTER}</p><input></form>"
              f"<section class=comments><article>{CHATTER}</article></section></article>",
    "broken": f"<!-- <p>{CHATTER}</p> --><script>var a = '</p><p>{CHATTER}';</script><style>p{{}}</style>"
              f"<div class='cookie-notice'>{CHATTER}</div><article>{BODY}</article><p class=ad>{CHATTER}<footer>{CHATTER}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(layout):
    page = f"<!DOCTYPE html><html><head><title>Harbour news</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert main_text.main_text(page, np.array(list(main_text.KINDS.values()))) == WANTED


def test_best_stretch_is_the_largest_of_all():
    r = random.Random(4)
    for _ in range(200):
        scores = np.array([r.randint(-5, 4) for _ in range(r.randrange(1, 12))], dtype=float)
        start, end = main_text.best_stretch(scores)
        every = [scores[i:j].sum() for i in range(len(scores)) for j in range(i, len(scores) + 1)]
        assert scores[start:end].sum() == max(every)


def test_scores_are_learned_from_marked_pages(spark):
    # Lists of long lines stand beside the article, so words and lists must come to score otherwise.
    page = "<body><table><tr><td>{0}</td></tr></table><article><p>{1}</p><p>ok</p></article><table><tr><td>{0}</table></body>"
    pages = spark.createDataFrame([(page.format("one two three four five six seven", f"{CHATTER} {i}"),)
                                   for i in range(30)], "html string")
    weights = main_text.learn_weights(pages)
    assert main_text.main_text(page.format("one two three four five six seven", CHATTER), weights) == f"{CHATTER}\nok"
    assert main_text.learn_weights(pages.limit(0)).tolist() == list(main_text.KINDS.values())


def test_odd_pages(spark):
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (3, "u", "<p></p><br>", "x"), (3, "u", "just words", "x"),
            (None, "u", "a < b &lt; c &nbsp; d<", "x"), (4, "u", "<p>" + "long text " * 50_000, "x"),
            (5, "u", "<div " * 2_000, "x"), (6, "u", "<p>one<wbr>two<br>three</p><!-- never closed <p>four", "x"),
            (7, "u", "<nav>" * 2_000 + "lost", "x")]
    found = main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string, text string"),
        main_text.learn_weights(spark.createDataFrame(rows, "page_id long, url string, html string, text string")))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    got = sorted(((r.page_id or 0, r.text) for r in found.collect()))
    assert got[:8] == [(0, "a < b < c d<"), (1, ""), (2, ""), (3, ""), (3, "just words"),
                       (4, ("long text " * 50_000).strip()), (5, "<div " * 1_999 + "<div"), (6, "onetwo three")]
    assert [r.n_chars for r in found.where("page_id = 4").collect()] == [499_999]
