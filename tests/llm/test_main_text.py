"""Main text of pages: block parsing, slopes of the labeller, and unseen layouts."""

import numpy as np
import pytest

from logmill.llm.main_text import Blocks, BlockLabeller, extract_main_text, fit_labeller, padded

# Made up for the test: pages whose parts are known.
PLAIN = """<!DOCTYPE html><html><head><title>Title %d</title><style>p{}</style></head><body><nav><ul><li><a href="/a">Home</a></li></ul></nav>
<article><h1>Heading %d</h1><p>First   part &amp; more &eacute;.<p><b>Second<br>part</p></article><footer>&copy; us</footer></body></html>"""
RICH = """<html><body><header>Site</header><div class="sidebar"><p>Other things to read</p></div><div id="cookie-notice">We store cookies</div>
<article><h1>Heading</h1><p>First part.</p><div class="ad">Buy now</div><p>Second part.</p><section class="comments"><p>Nice text, thanks</p></section>
</article><form><label>Your mail</label></form><script>var a = "<p>no</p>";</script><footer>us</footer></body></html>"""


def test_blocks_keep_text_and_names():
    found = Blocks("<div class='Main-text x1'>a <b>b</b>\n c<p>d<p>e</div>f<script>if (a < b) '</p>'</script>&lt;g&gt; &am").found
    assert [t for _, t, _ in found] == ["a b c", "d", "e", "f<g> &am"]
    assert found[1][0] == ["div", ".main", ".text", ".x", "p"] and found[3][0] == []


def test_slopes_match_differences():
    rng = np.random.default_rng(0)
    model = BlockLabeller()
    model.weights = {k: w.astype(np.float64) * 3 for k, w in model.weights.items()}
    x, lengths = padded([rng.random((n, model.weights["forward"].shape[0] - 16)) for n in (4, 2)])
    x = x.astype(np.float64)
    side = rng.normal(size=(2, 4, 16))
    for name in ("forward", "backward"):
        w = model.weights[name]
        _, steps = model._run(x, w)
        slopes = model._slopes(x, w, steps, side)
        for at in ((0, 3), (5, 20), (-1, 40), (-3, 60)):
            up, down = w.copy(), w.copy()
            up[at] += 1e-2
            down[at] -= 1e-2
            change = ((model._run(x, up)[0] - model._run(x, down)[0]) * side).sum() / 2e-2
            assert slopes[at] == pytest.approx(change, rel=2e-2, abs=1e-3)


def test_articles_are_found_in_known_and_unknown_layouts(spark):
    rows = [(i, PLAIN % (i, i), "x") for i in range(40)] + [(90, RICH, None), (91, None, None), (92, "", None), (0, PLAIN % (0, 0), "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = extract_main_text(pages, fit_labeller(pages)).collect()
    assert len(got) == len(rows)
    texts = {r["page_id"]: r["text"] for r in got}
    assert all(texts[i] == f"Heading {i}\nFirst part & more é.\nSecond part" for i in range(40))
    assert texts[90] == "Heading\nFirst part.\nSecond part." and texts[91] == texts[92] == ""
    assert extract_main_text(pages.limit(0), fit_labeller(pages.limit(0))).count() == 0
