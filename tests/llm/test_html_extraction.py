"""Tests for HTML block parsing, LSTM gradients and extraction accuracy on held-out pages."""

import html
import re

import numpy as np
import pytest

from tallybank.llm import lstm
from tallybank.llm.html_blocks import vectorize_blocks, parse_page
from tallybank.llm.html_extraction import (
    extract_main_text,
    predict_main_texts,
    train_labeller,
)
from tallybank.llm.page_layouts import SyntheticPageGenerator
from tallybank.llm.tables import read_table
from tests.llm.support import (
    generate_text,
    collect_row_counts,
    read_sample_rows,
    add_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"

# Hand-written templates. MAIN and HEAD mark article text; SIDE and LINK mark boilerplate.
PAGE_TEMPLATES = [
    """<header><h1>LINK</h1><nav><a>LINK</a><a>LINK</a></nav></header>
       <div class="cookie-bar">SIDE</div>
       <main><article><h1>HEAD</h1><p>MAIN</p><aside>SIDE</aside><h2>HEAD</h2><p>MAIN</p>
       <ul><li>HEAD<li>HEAD</ul></article><section id="comments"><h2>LINK</h2>
       <article><p>SIDE</p></article><article><p>SIDE</p></article></section></main>
       <footer><p>SIDE</footer>""",
    """<div id="topMenu"><a>LINK</a> <a>LINK</a></div>
       <div class="page has-sidebar"><div id="content">
       <h1>HEAD</h1><p>MAIN<p>MAIN<div class="ad-slot">SIDE</div><p>MAIN</p></div>
       <div class="sidebar"><p>SIDE</p></div></div><div id="footer">SIDE</div>""",
    """<div class="a1"><ul><li><a>LINK</a><li><a>LINK</a><li><a>LINK</a></ul></div><div class="b2">
       <h1>HEAD</h1><p>MAIN</p><p>MAIN</p><p>MAIN</p></div>
       <div class="c3"><a>LINK</a><a>LINK</a></div>
       <div class="d4">&copy; LINK</div>""",
    """<table><tr><td><a>LINK</a><br><a>LINK</a></td><td><h1>HEAD</h1>MAIN<br><br>MAIN</td></tr>
       </table><form><label>SIDE</label><input><button>LINK</button></form>""",
    """<form id="page"><nav><a>LINK</a></nav><article><header><h1>HEAD</h1></header><p>MAIN</p>
       <blockquote>MAIN</blockquote><p hidden>SIDE</p><footer>SIDE</footer></article></form>""",
    """<nav><a>LINK</a></nav><main><p>MAIN</p><p>MAIN</p></main>
       <div class="comments"><p>SIDE</p></div>""",
    "<p>MAIN</p><p>MAIN</p>",
    "MAIN",
]


def render_template(template, seed):
    """Fill the template with synthetic text and return the page and its expected main text."""
    word_counts = {"MAIN": 60, "HEAD": 6, "SIDE": 25, "LINK": 2}
    main_blocks = []

    def fill_placeholder(match):
        words = generate_text(
            word_counts[match[0]], f"{seed} {match.start()}"
        ) + "." * (word_counts[match[0]] > 9)
        main_blocks.extend([words] * (match[0] in ("MAIN", "HEAD")))
        return words

    return re.sub("|".join(word_counts), fill_placeholder, template), " ".join(
        main_blocks
    )


@pytest.fixture(scope="module")
def weights(spark, sample_dir):
    return train_labeller(
        read_table(spark, sample_dir, "pages").where("page_id % 2 = 0")
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a<b>b</b> \n c<br>d<p>&lt;e&gt; &amp;amp; &#233;",
            ["ab c d", "<e> &amp; é"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        ("<div>a<div>b</div>c</div></span></div><hr>d", ["a", "b", "c", "d"]),
        ("a<svg><g><text>b</text></g></svg>c<noscript><p>d</noscript>", ["ac"]),
        ("<![what]>1 < 2 &#" + "9" * 5000 + ";", ["1 < 2 \ufffd"]),
        ("<div><b>" * 30_000 + "deep", ["deep"]),
        (None, []),
    ],
    ids=["inline", "unseen", "nested", "drawing", "broken", "deep", "null"],
)
def test_parses_page_into_text_blocks(page, blocks):
    assert parse_page(page).texts == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: w.astype(float) for name, w in lstm.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(8, 3))
    lengths = np.array([3, 0, 4, 1])
    labels = rng.random(8) < 0.5

    def compute_loss():
        negative_margins = lstm.logits(weights, inputs, lengths) * np.where(
            labels, -1, 1
        )
        return np.logaddexp(0, negative_margins).mean()

    for name, gradient in lstm.gradients(weights, inputs, lengths, labels).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            weights[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_lstm_learns_bidirectional_context():
    sequences = np.random.default_rng(0).integers(0, 2, (1500, 5, 1)).astype(np.float32)
    labels = (sequences[:, 0] * sequences[:, -1] > 0).repeat(5, axis=1)
    trained_weights = lstm.train(list(zip(sequences[:1400], labels)), width=8)
    scores = lstm.logits(
        trained_weights, sequences[1400:].reshape(-1, 1), np.full(100, 5)
    )
    assert ((scores > 0) == labels[1400:].ravel()).mean() > 0.98


def test_extracts_articles_from_held_out_sample_pages(weights, sample_dir):
    pages = [
        page
        for n, page in read_sample_rows(sample_dir, "pages", "page_id", "html")
        if n % 2
    ]
    articles = [re.search("(?s)<article>(.*)</article>", page)[1] for page in pages]
    expected = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", a)).split()) for a in articles
    ]
    assert predict_main_texts(pages, weights) == expected


def test_block_label_accuracy_on_held_out_layouts(weights):
    generator = SyntheticPageGenerator([generate_text(5000, "held out")], seed=99)
    pages = [parse_page(generator.page()) for _ in range(300)]
    pages = [page for page in pages if page.labels is not None]
    scores = lstm.logits(
        weights, vectorize_blocks(pages), np.array([len(p.texts) for p in pages])
    )
    assert (
        (scores > 0) == np.concatenate([page.labels for page in pages])
    ).mean() > 0.96


@pytest.mark.parametrize("number", range(len(PAGE_TEMPLATES)))
def test_extracts_main_text_from_hand_written_templates(weights, number):
    pages, expected = zip(
        *(render_template(PAGE_TEMPLATES[number], seed) for seed in range(5))
    )
    assert predict_main_texts(list(pages), weights) == list(expected)


def test_handles_edge_case_rows(spark, weights):
    page, text = render_template(PAGE_TEMPLATES[0], 0)
    long_page, long_text = render_template(
        f"<nav>LINK</nav><article>{'<p>MAIN' * 3000}</article>", 0
    )
    expected = {
        None: "",
        "": "",
        "<script>x</script>": "",
        page: text,
        long_page: long_text,
    }
    rows = [(n, "url", page_html) for n, page_html in enumerate(expected)] + [
        (None, None, page)
    ] * 2
    extracted = extract_main_text(
        add_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)), weights
    )
    assert collect_row_counts(extracted) == {
        (n, url, expected[p]): 1 + (n is None) for n, url, p in rows
    }


def test_empty_input_trains_and_returns_no_rows(spark):
    pages = spark.createDataFrame([], PAGES_SCHEMA)
    assert extract_main_text(pages, train_labeller(pages, composed_pages=20)).isEmpty()
