"""Test block parsing, LSTM gradients and extraction from held-out pages, using synthetic data."""

import random
from collections import Counter

import numpy as np
import pytest

from aislewise.llm import bilstm
from aislewise.llm.html_blocks import parse_page
from aislewise.llm.html_layout import analyse_layout, weak_labels
from aislewise.llm.main_text import (
    TrainingConfig,
    extract_main_text,
    fit_block_labeller,
)
from aislewise.sources.readers import create_small_df
from tests.llm.made_up import generate_text, tally, with_conflicting_columns

LAYOUTS = [
    """<header><h1>{other}</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>
    </header>{body}<div class="ad-slot">{other}</div></article><section id="comments"><article>
    <p>{other}</article></section></main><aside><p>{other}</aside><footer>{other}</footer>""",
    """<div class="cookieNotice"><p>{other}<button>OK</button></div><div id="menu">{menu}</div>
    <div class="page has-sidebar"><div class="post"><h1>{title}</h1>{body}</div>
    <div class="sidebar"><p>{other}</div></div><form><label>{other}</label></form>""",
    """<table><tr><td>{menu}<td><h2>{title}</h2>{body}<tr><td><small>Fine print</small></table>""",
    """<div class="{n[0]}">{menu}</div><div class="{n[1]}"><p>{other}</div><div class="{n[2]}">
    <div class="{n[3]}"><h1>{title}</h1>{body}</div><div class="{n[4]}">{replies}</div></div>
    <div class="{n[5]}"><h3>More</h3><p>{other}</p>{menu}</div><div>{other}</div>""",
    """<div>{menu}</div><div><h1>{title}</h1><div>{sections}</div></div><div>Fine print</div>""",
]


def page(number: int) -> tuple[str, str]:
    """Generate a page and return its HTML and expected main text."""
    rng = random.Random(number)
    title, *body = (
        generate_text(rng.randint(15, 60), rng.random())
        for _ in range(rng.randint(3, 9))
    )
    html = LAYOUTS[number % len(LAYOUTS)].format(
        title=title,
        body="".join(f"<p>{line}</p>" for line in body),
        sections="".join(f"<section><p>{line}</section>" for line in body),
        replies=f"<div><a href=/>Name</a><p>{generate_text(40, rng.random())}</div>"
        * rng.randint(0, 6),
        n=["".join(rng.choices("bcdfghjk", k=5)) for _ in range(6)],
        other=generate_text(25, rng.random()),
        menu="<ul>"
        + "".join(f"<li><a href=/>{w}</a>" for w in generate_text(5, number).split())
        + "</ul>",
    )
    return html, "\n".join([title, *body])


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p> a\n <b>b</b><i>c</i>&nbsp;&amp;lt; &#233;<br>d<p>e",
            ["a bc &lt; é d", "e"],
        ),
        (
            "<title>t</title><script>s='</p>'</script><style>p{}</style><!-- c -->x",
            ["x"],
        ),
        (
            "<div>a<p>b</p>c</div><svg><title>t</title></svg><noscript><p>n</noscript>d",
            [*"abcd"],
        ),
        ("<b><p>a</b>b</p><![if x]><![odd]>1 < 2 <a href='", ["ab", "1 < 2"]),
        ("</p></div> ", []),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert parse_page(html).texts == blocks


@pytest.mark.parametrize("number", range(len(LAYOUTS)))
def test_weak_labels_identify_main_text(number):
    html, expected_text = page(number)
    blocks = parse_page(html)
    labels = weak_labels(analyse_layout(blocks))
    assert (
        "\n".join(text for text, is_main in zip(blocks.texts, labels) if is_main)
        == expected_text
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = {
        k: v.astype(float) for k, v in bilstm.init_parameters(4, 3, rng).items()
    }
    inputs = rng.normal(size=(9, 4))
    offsets = np.array([0, 2, 2, 8, 9])
    targets = rng.random(9)

    def compute_loss() -> float:
        logits = bilstm.logits(parameters, inputs, offsets)
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for name, gradient in bilstm.compute_gradients(
        parameters, inputs, offsets, targets
    ).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            parameters[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            parameters[name][index] -= 1e-7


def test_context_is_bidirectional_and_does_not_leak_across_sequences():
    rng = np.random.default_rng(1)
    parameters = bilstm.init_parameters(4, 3, rng)
    offsets = np.array([0, 5, 8])
    inputs = rng.normal(size=(8, 4))
    perturbed = inputs + (np.arange(8) == 2)[:, None]
    differs = np.not_equal(
        *(bilstm.logits(parameters, x, offsets) for x in (inputs, perturbed))
    )
    assert list(differs) == [True] * 5 + [False] * 3


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string, html string")
    )


def test_extracts_main_text_from_held_out_and_edge_case_pages(spark):
    lines = [generate_text(12, seed=n) for n in range(5000)]
    edge_cases = [
        (None, ""),
        ("", ""),
        ("<script>only()</script>", ""),
        ("<nav>Home</nav><article><p>" + "<p>".join(lines), "\n".join(lines)),
        ("<div>" * 5000 + "<article><p>deep &lt;down&gt;", "deep <down>"),
    ]
    training_rows = [
        (1, None, html) for html, _ in [*map(page, range(90)), *edge_cases]
    ]
    labeller = fit_block_labeller(pages(spark, training_rows))

    cases = [
        *enumerate([*map(page, range(100, 160)), *edge_cases]),
        (None, page(7)),
        (None, page(7)),
    ]
    result_df = extract_main_text(
        pages(spark, [(n, None, html) for n, (html, _) in cases]), labeller
    )
    assert tally(result_df) == Counter((n, None, text) for n, (_, text) in cases)


def test_extracts_article_between_long_menu_and_comments(spark):
    def make_noisy_page(number: int) -> tuple[str, str]:
        lines = [generate_text(30, seed=10 * number + n) for n in range(5)]
        menu = "".join(
            f"<li><a href=/>{word}</a>" for word in generate_text(100, number).split()
        )
        comments = "".join(
            f"<p>{generate_text(12, seed=1000 * number + n)}" for n in range(100)
        )
        article = f"<article><p>{'<p>'.join(lines)}</article>"
        return (
            f"<nav><ul>{menu}</ul></nav>{article}<div id=comments>{comments}",
            "\n".join(lines),
        )

    rows = [(n, None, make_noisy_page(n)[0]) for n in range(1, 21)]
    labeller = fit_block_labeller(pages(spark, rows[:16]), TrainingConfig(steps=100))
    result_df = extract_main_text(pages(spark, rows[16:]), labeller)
    assert tally(result_df) == Counter(
        (n, None, make_noisy_page(n)[1]) for n, _, _ in rows[16:]
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(
        pages(spark, []), fit_block_labeller(pages(spark, []))
    ).isEmpty()
