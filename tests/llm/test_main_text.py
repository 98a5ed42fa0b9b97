"""The text extractor on pages it was not trained on, its decoding against all labellings, and odd html."""

import itertools

import pytest

from delaymart.llm import main_text
from delaymart.llm.sample_pages import labelled_pages


@pytest.fixture(scope="module")
def model():
    return main_text.train(labelled_pages(main_text.TRAINING_PAGES))


def test_held_out_pages(model):
    right = total = 0
    for html, main in labelled_pages(200, seed=77):
        page = main_text.blocks(html)
        right += sum((b[0] in main) == keep for b, keep in zip(page, model.labels(page)))
        total += len(page)
    assert right / total >= 0.96


def test_decoding_matches_all_labellings(model):
    for html, _ in labelled_pages(30, seed=5):
        page = main_text.blocks(html)[:9]
        scores = model.scores(page)

        def value(labels):
            return sum(s for s, y in zip(scores, labels) if y) + sum(model.moves[a][b] for a, b in zip(labels, labels[1:]))

        best = max(value(x) for x in itertools.product([0, 1], repeat=len(page)))
        assert value([int(x) for x in model.labels(page)]) == pytest.approx(best)


def test_whole_article_without_the_rest(model):
    html = """<!DOCTYPE html><title>no</title><style>p{}</style><script>var t="</p>";</script><nav><ul><li><a href=x>Home</a></ul></nav>
    <div class="cookie-notice">We use cookies.</div><!-- <p>hidden</p> --><article><h1>A  title &amp; more</h1>
    <p>First&nbsp;part <b>bold</b>,<br>next   line.<p>Caf&eacute; &lt;tag&gt; 1 &#60; 2<div class="advert">Buy now!</div><p>End.</p>
    <section class="comments"><p>Nice one, thanks.</p></section></article><footer>&copy; site</footer>"""
    assert model.text(html) == "A title & more\nFirst part bold, next line.\nCafé <tag> 1 < 2\nEnd."


@pytest.mark.parametrize("between, kept", [
    ('<video-js id="v"></video-js>', ""), ("<svg-icon name=x></svg-icon>", ""), ("<title-bar></title-bar>", ""),
    ('<svg width="1"/>', ""), ('<svg aria-label="a > b" />', ""), ("<svg><text>no</text></svg>", ""), ("<video/>no</video>", ""),
    ("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p>", "So x=2 holds.\n"), ("<math/>", ""),
])
def test_text_after_an_element_is_kept(model, between, kept):
    assert model.text(f"<article><p>One.</p>{between}<p>Two.</p></article>") == f"One.\n{kept}Two."


def test_odd_pages(spark, model):
    long = "<article>" + "<p>word after word.</p>" * 30_000 + "</article>"
    rows = [(1, None), (2, ""), (3, "<<<>>> <p"), (4, "<script>never closed"), (5, long), (5, long), (6, '<article><p title="a>b">x</article>')]
    pages = spark.createDataFrame([(i, f"u{i}", h, "clash") for i, h in rows], "page_id long, url string, html string, text string")
    got = main_text.extract_main_text(pages, model).collect()
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    by_id = {r.page_id: r.text for r in got}
    assert by_id[1] == by_id[2] == by_id[4] == "" and by_id[5].count("\n") == 29_999 and by_id[6] == "x"
    assert main_text.extract_main_text(pages.limit(0), model).collect() == []


@pytest.mark.parametrize("inside", ["<picture><source srcset=x><img src=y></picture>", "<button>press</button>", "<label>name</label>", "<x-tip>glossary</x-tip>"])
def test_only_block_elements_end_a_line(inside):
    assert len(main_text.blocks(f"<p>Before {inside} after it.</p><p>Next.</p>")) == 2
