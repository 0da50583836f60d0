"""Test malformed HTML parsing, BiLSTM gradients and content extraction from unseen layouts."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from slotcast.llm.bilstm import BiLstm
from slotcast.llm.html_blocks import parse_leaves
from slotcast.llm.html_extraction import BlockLabeller
from slotcast.sources.small import create_small_dataframe
from tests.llm.samples import generate_sentence

PAGE_SCHEMA = "page_id long, html string, text string"

# Synthetic page templates, formatted with an article, a list of links and boilerplate text.
SEMANTIC_HTML = """<html><head><title>Site</title></head><body><header><h2>Site</h2><nav>{links}</nav>
</header><div id="cookieNotice"><p>{other}</p></div><main><article>{article}<div class="ad-slot">
{other}</div></article><section id="comments"><article><p>{other}</p></article></section></main>
<aside><p>{other}</p></aside><form><label>Mail</label><button>Go</button></form><footer>{other}"""
CLASS_HINTED_HTML = """<body class="has-sidebar"><div id="menu">{links}</div><div class="post-body">{article}
</div><div class="reader-comments"><p>{other}</p><p>{other}</p></div><div class="foot">Bye.</div>"""
UNMARKED_HTML = """<body><div class="x1">{links}</div><div class="k7"><div class="q2">{article}</div>
<div class="z9"><h3>More</h3>{links}</div></div><div class="b4">© Example</div></body>"""


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a <b>b</b>c\n d<br>e<p>f &amp;lt; &#233;&nbsp;&copy",
            ["a bc d", "e", "f &lt; é ©"],
        ),
        ('<script>x="</p>"</script><STYLE>p{}</style><!-- <p>no -->yes', ["yes"]),
        ('<a title="a > b">1 < 2</a><svg/> & 3<div', ["1 < 2 & 3"]),
        ("</div></p><ul><li>a<li>b</ul><script>never closed", ["a", "b"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["blocks", "hidden", "brackets", "stray", "reference", "deep"],
)
def test_parse_leaves_extracts_visible_text(page, texts):
    assert [leaf.text for leaf in parse_leaves(page)] == texts


@given(st.lists(st.sampled_from("<p> </p> <b> </b> <li> <tr> <td> </td> x".split())))
def test_preserves_text_with_arbitrary_tag_nesting(parts):
    assert "".join(
        leaf.text for leaf in parse_leaves("".join(parts))
    ) == "x" * parts.count("x")


def test_gradients_match_finite_differences_and_sequences_are_independent():
    rng = np.random.default_rng(0)
    network = BiLstm(3, width=4, hidden=2)
    network.weights = {
        name: rng.normal(0, 0.7, weight.shape)
        for name, weight in network.weights.items()
    }
    features = rng.normal(size=(9, 3))
    offsets = np.array([0, 3, 3, 8, 9])
    labels = rng.integers(2, size=9)
    assert network.logits(features, offsets)[3:8] == pytest.approx(
        network.logits(features[3:8], np.array([0, 5]))
    )

    def compute_loss():
        logits = network.logits(features, offsets)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(features, offsets, labels).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            network.weights[name][index] += 1e-7
            assert gradient[index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=1e-5
            )
            network.weights[name][index] -= 1e-7


@pytest.fixture(scope="module")
def labeller(spark):
    rng = random.Random(0)
    articles = (
        "<p>".join(generate_sentence(rng, rng.randint(2, 70)) for _ in range(5))
        for _ in range(40)
    )
    rows = [(1, f"<article><p>{article}</article>", None) for article in articles]
    return BlockLabeller.fit(
        create_small_dataframe(spark, [*rows, (None, None, None)], PAGE_SCHEMA)
    )


@pytest.mark.parametrize(
    ("layout", "least"),
    [(SEMANTIC_HTML, 40), (CLASS_HINTED_HTML, 40), (UNMARKED_HTML, 38)],
)
def test_extracts_articles_from_unseen_layouts(labeller, layout, least):
    rng, pages, expected = random.Random(1), [], []
    for _ in range(40):
        blocks = [generate_sentence(rng, 5)]
        blocks += [
            generate_sentence(rng, rng.randint(8, 60)) for _ in range(rng.randint(1, 9))
        ]
        links = "".join(
            f'<li><a href="/">{generate_sentence(rng, 1)}</a>' for _ in range(4)
        )
        article = f"<h1>{blocks[0]}</h1><p>{'</p><p>'.join(blocks[1:])}</p>"
        boilerplate = generate_sentence(rng, 30)
        pages.append(
            layout.format(article=article, links=f"<ul>{links}</ul>", other=boilerplate)
        )
        expected.append("\n".join(blocks))
    actual = labeller.main_texts(pages).to_pylist()
    assert (
        sum(
            text == expected_text
            for text, expected_text in zip(actual, expected, strict=True)
        )
        >= least
    )


def test_extract_handles_edge_case_pages(spark, labeller):
    rng = random.Random(2)
    lines = [generate_sentence(rng, rng.randint(1, 20)) for _ in range(5000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<script>only()</script>", ""),
        ('<nav><a href="/">Home</a></nav>', ""),
        *[("<article><p>Twice 😀.</p></article>", "Twice 😀.")] * 2,
        (f"<article><p>{'<p>'.join(lines)}</article><footer>Bye", "\n".join(lines)),
    ]
    pages = create_small_dataframe(
        spark, [(None, page, "extra") for page, _ in cases], PAGE_SCHEMA
    )
    actual = labeller.extract(pages).select("text", "n_chars").collect()
    assert actual == [(text, len(text)) for _, text in cases]


def test_fit_and_extract_handle_empty_input(spark):
    pages = create_small_dataframe(spark, [], PAGE_SCHEMA)
    assert BlockLabeller.fit(pages, layouts=5, steps=2).extract(pages).collect() == []
