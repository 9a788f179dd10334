import random
from itertools import product

import numpy as np
import pytest

from tabwright.llm.crf import LinearChainCRF, LabelledSequences, make_crf_objective
from tabwright.llm.html_blocks import extract_block_features, extract_text_blocks
from tabwright.llm.main_text import (
    extract_main_text,
    fit_block_model,
    label_by_markup,
    select_page_sample,
)
from tabwright.runtime import create_local_df

LABELLED_SCHEMA = "html string, main_text string"


def made_up_page(seed):
    rng = random.Random(seed)

    def random_sentence():
        return (
            " ".join(f"w{rng.getrandbits(12)}" for _ in range(rng.randint(3, 40))) + "."
        )

    lines = [random_sentence() for _ in range(rng.randint(2, 6))]
    paragraphs = [f"<p>{line}</p>" for line in lines]
    paragraphs.insert(
        rng.randint(0, len(lines)), f'<div class="ad">{random_sentence()}</div>'
    )
    article = rng.choice(
        ["<article>{}</article>", '<div id="postBody">{}</div>']
    ).format("".join(paragraphs))
    parts = [
        article,
        "<nav><a>Home</a></nav>",
        f"<aside><p>{random_sentence()}</aside>",
        f'<div class="comments"><p>{random_sentence()}</div>',
    ]
    return "".join(
        rng.sample(parts, len(parts))
    ) + f"<footer>{random_sentence()}", "\n".join(lines)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<title>t</title><script>a='</p><p>'</SCRIPT><style>p{}</style><!-- <p>c -->seen",
            ["seen"],
        ),
        (
            "<p>un<b>bro</b>ken &amp;amp;\n\t&#233;&nbsp;1 < 2<p><i>next<br>line</p>",
            ["unbroken &amp; é 1 < 2", "next", "line"],
        ),
        (
            "<ul><li>a<li title='x>y'>b</ul></div></b>c<svg><text>no</text></svg><svg/>d<a href=",
            ["a", "b", "cd"],
        ),
        (
            "<div>" * 20_000 + "deep &#" + "9" * 5_000 + ";" + "</span>" * 20_000,
            ["deep \ufffd"],
        ),
        ("<![if odd]>a<?x?><script>never closed", ["a"]),
    ],
    ids=["unseen", "inline", "broken", "deep", "declarations"],
)
def test_extracts_text_blocks(page, expected):
    assert [block.text for block in extract_text_blocks(page)] == expected


def test_crf_loss_gradient_and_decoding_match_brute_force():
    feature_names = list("abcde")
    labels = (1, 1, 0, 1, 0)
    is_tied = [False, True, False, True, True]
    sequences = LabelledSequences(
        np.array([5]),
        np.array(labels),
        np.array(is_tied),
        np.arange(5),
        np.arange(5),
        feature_names,
    )
    objective = make_crf_objective(sequences, penalty=0.0)
    for weights in np.random.default_rng(0).normal(size=(20, 13)):
        transitions = weights[5:].reshape(2, 2, 2)
        scores = {
            path: weights[:5] @ path
            + sum(
                transitions[int(is_tied[n]), path[n - 1], path[n]] for n in range(1, 5)
            )
            for path in product((0, 1), repeat=5)
        }
        loss, gradient = objective(weights)
        assert loss == pytest.approx(
            np.logaddexp.reduce(list(scores.values())) - scores[labels]
        )
        assert gradient == pytest.approx(
            [
                (objective(weights + step)[0] - loss) / 1e-6
                for step in 1e-6 * np.eye(13)
            ],
            abs=1e-4,
        )
        model = LinearChainCRF(
            dict(zip(feature_names, weights.tolist())), transitions.tolist()
        )
        assert tuple(model.decode(feature_names, is_tied)) == max(
            scores, key=scores.get
        )


def test_extracts_main_text_from_held_out_and_edge_case_pages(spark):
    train_df = create_local_df(
        spark,
        [*map(made_up_page, range(80)), (None, "x"), ("<p>x", None), ("", "")],
        LABELLED_SCHEMA,
    )
    long_text = "\n".join(
        f"Line number {n} of a very long article." for n in range(5_000)
    )
    edge_cases = [
        (None, ""),
        ("", ""),
        ("<nav><a>Home</a></nav>", ""),
        ("<article><p>" + long_text.replace("\n", "<p>"), long_text),
    ]
    pages_df = create_local_df(
        spark,
        [*map(made_up_page, range(100, 140)), *edge_cases, *edge_cases],
        LABELLED_SCHEMA,
    ).selectExpr("*", "0 AS text")
    model = fit_block_model(train_df)
    result = extract_main_text(pages_df, model).collect()
    assert [row.text for row in result] == [row.main_text for row in pages_df.collect()]
    assert extract_main_text(pages_df.limit(0), model).collect() == []
    assert {
        row.text
        for row in extract_main_text(
            pages_df, fit_block_model(train_df.limit(0))
        ).collect()
    } == {""}


def test_labels_only_pages_with_semantic_markup(spark):
    rows = [*map(made_up_page, range(20)), (None, None)]
    labelled_df = label_by_markup(create_local_df(spark, rows, LABELLED_SCHEMA))
    assert [tuple(row) for row in labelled_df.collect()] == [
        row for row in rows[:-1] if "<article>" in row[0]
    ]


def test_page_sample_respects_count_and_size_limits(spark):
    pages_df = create_local_df(
        spark, [(f"{n:10}",) for n in range(50)] * 2 + [("x" * 999,)], "html string"
    )
    assert (
        select_page_sample(pages_df, 7, 500).count(),
        select_page_sample(pages_df, 99, 125).count(),
    ) == (7, 12)


def test_lines_in_nested_unclosed_tags_share_a_container():
    blocks = extract_text_blocks(
        "<div>" + "<font>line<br>" * 50_000 + "</div><div><p>one<p>two</div>"
    )
    assert extract_block_features(blocks)[1] == [False, *[True] * 49_999, False, True]
