import html
import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, collect_rows, table
from tests.llm import other_sites
from tests.llm.corpus import (
    create_docs_df,
    generate_prose,
    read_rows,
    generate_words,
    write_tables,
)
from tripleshard.llm import queries
from tripleshard.llm.crf import LinearChain, ChainCrf, negative_log_likelihood
from tripleshard.llm.html_blocks import FEATURE_BITS, extract_leaf_blocks
from tripleshard.llm.html_extraction import (
    MainTextExtractor,
    build_pseudo_labelled_pages,
)
from tripleshard.llm.html_names import HINT_WORDS
from tripleshard.llm.page_layouts import RandomLayout

ARTICLE_LINES = [
    "A made-up headline",
    generate_prose(1, 50),
    generate_prose(2, 80),
    "Short one.",
    generate_prose(3, 40),
]
BODY_HTML = f"<h1>{ARTICLE_LINES[0]}</h1>" + "".join(
    f"<p>{line}</p>" for line in ARTICLE_LINES[1:]
)
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{word}">{word}</a></li>'
    for word in ("Home", "News", "About us", "Contact")
)
BOILERPLATE_TEXTS = [generate_prose(10 + i, 25) for i in range(5)]

# Handwritten test layouts.
LAYOUTS = {
    "semantic": f"""<header><h2>Site</h2><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><main><article>{BODY_HTML}
        <section id="comments"><h3>2 comments</h3><article><p>{BOILERPLATE_TEXTS[0]}</p></article></section></article>
        <aside><p>{BOILERPLATE_TEXTS[1]}</p></aside></main><footer><p>{BOILERPLATE_TEXTS[2]}</p></footer>""",
    "blog": f"""<div id="cookieBanner"><p>{BOILERPLATE_TEXTS[0]}</p><button>OK</button></div><div id="wrap">
        <ul class="main-menu">{NAV_LINKS_HTML}</ul><div class="post"><div class="entry-content">{BODY_HTML}</div></div>
        <div class="comment-list"><div class="comment"><b>Sam</b><p>{BOILERPLATE_TEXTS[1]}</p></div></div>
        <div class="widget-area"><h3>About</h3><p>{BOILERPLATE_TEXTS[2]}</p></div>
        <div class="site-footer">{BOILERPLATE_TEXTS[3]}</div></div>""",
    "table": f"""<table><tr><td colspan=2><a href="/">Site</a><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{BODY_HTML}
        <tr><td colspan=2>&copy; 2001 Somebody</table>""",
    "unnamed": f"""<div class="x1"><ul>{NAV_LINKS_HTML}</ul></div><div class="x2"><div class="x3">{BODY_HTML}</div>
        <div class="x4"><h3>More</h3><ul>{NAV_LINKS_HTML}</ul></div></div>
        <div class="x5">&copy; Somebody. All rights kept.</div>""",
    "interrupted": f"""<article>{BODY_HTML.replace("<p>Short", f'<div class="ad-slot">{BOILERPLATE_TEXTS[0]}</div><p>Short')}
        <form><p>Get our letter every week.</p><input><button>Join</button></form></article>""",
    "plain": BODY_HTML,
    "divs": f"""<div><div>{BOILERPLATE_TEXTS[0]}</div><button>OK</button></div><div><ul>{NAV_LINKS_HTML}</ul></div>
        <div>{BODY_HTML.replace("p>", "div>")}</div><div><ul>{NAV_LINKS_HTML}</ul>&copy; Somebody</div>""",
    "sections": f"""<nav>{NAV_LINKS_HTML}</nav><div>{BODY_HTML.replace("<p>", "<section><p>").replace("</p>", "</p></section>")}</div>
        <div id="comments"><p>{BOILERPLATE_TEXTS[0]}</p></div><footer>{BOILERPLATE_TEXTS[1]}</footer>""",
    "line_breaks": f"""<table><tr><td>{NAV_LINKS_HTML}</td><td><h1>{ARTICLE_LINES[0]}</h1>{"<br><br>".join(ARTICLE_LINES[1:])}</td></tr>
        </table><center>&copy; Somebody</center>""",
    "long_comments": f"""<article><header>{BODY_HTML.replace("</h1>", "</h1></header>")}
        <ul class="related">{NAV_LINKS_HTML}</ul></article>
        <section><h2>Comments</h2>{"".join(f"<div><b>Sam</b><p>{text * 4}</p></div>" for text in BOILERPLATE_TEXTS)}</section>""",
    "unnamed_comments": f"""<div class="a">{NAV_LINKS_HTML}</div><div class="b">{BODY_HTML}</div><div class="c"><h3>Comments</h3>
        {"".join(f"<div><span>Sam said:</span><p>{text}</p></div>" for text in BOILERPLATE_TEXTS[:3])}</div>""",
}

HEAD = BODY_HTML[: BODY_HTML.index("<p>Short")]
LATE = BODY_HTML[BODY_HTML.index("<p>Short") :]
COMMENTS_HTML = "".join(
    f"<div><b>Sam</b><p>{text}</p></div>" for text in BOILERPLATE_TEXTS
)
LAYOUTS |= {
    "flagged_article": f"""<nav>{NAV_LINKS_HTML}</nav><article class="post has-comments">{BODY_HTML}</article>
        <div class="comments">{COMMENTS_HTML}</div>""",
    "paper": f"""<nav>{NAV_LINKS_HTML}</nav><article>{HEAD}<section id="discussion">{LATE}</section></article>""",
    "readers_discuss": f"""<article>{BODY_HTML}<section id="discussion">{COMMENTS_HTML}</section></article>""",
}


@pytest.fixture(scope="module")
def extractor(spark, sample_dir):
    return MainTextExtractor.fit(
        build_pseudo_labelled_pages(queries.read_table(spark, sample_dir, "pages"))
    )


def extract_texts(spark, extractor, pages):
    extracted_df = create_docs_df(spark, enumerate(pages)).select(
        "doc_id", extractor.main_text("text")
    )
    return [text for _, text in sorted(collect_rows(extracted_df))]


@pytest.mark.parametrize(
    "page, texts",
    [
        (
            "<p>a<b>b</b>\n <i>c</i>&nbsp;&amp;lt; &#233;&copy<p>d<br>e",
            ["ab c &lt; é©", "d", "e"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        ('<div hidden>a<p>b</div><p style="display: none">c<p>d</span></div>', ["d"]),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul>1 < 2", ["a", "b", "c", "d", "1 < 2"]),
        (
            "<![endif]><![x y]><svg/>a&#" + "9" * 5000 + ";<p" + " <a" * 50_000,
            ["a\ufffd"],
        ),
        (
            "".join(f"&#{'0' * n}65;&#x{'0' * n}42;" for n in (0, 7, 99, 5000))
            + "&#000000000;",
            ["ABABABAB\ufffd"],
        ),
        ("<div>" * 20_000 + "deep" + "</i>" * 20_000, ["deep"]),
    ],
    ids=["inline", "unshown", "hidden", "lists", "broken", "padded", "deep"],
)
def test_extracts_leaf_blocks(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


MARKUP_FRAGMENTS = st.sampled_from(
    [
        *"< </ <! <![ <!-- --> <? /> ]]> &# &#x p li td a div title script".split(),
        *" >&;=\"'9",
    ]
)


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(st.lists(MARKUP_FRAGMENTS, max_size=25).map("".join))
def test_blocks_are_non_empty_and_whitespace_normalized(page):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in extract_leaf_blocks(page)
    )


def test_block_features_include_ancestors():
    first, second, third = extract_leaf_blocks(
        '<article><p><b>a<p>b</article><div id="sideBar"><a href="/">c</a></div>'
    )
    assert (
        first.features & second.features & FEATURE_BITS["in article"]
        and second.joined
        and not third.joined
    )
    assert (
        third.features & FEATURE_BITS["in .sidebar"]
        and third.features & FEATURE_BITS["links 3"]
        and not third.features & FEATURE_BITS["in p"]
    )


def test_viterbi_and_likelihood_match_brute_force():
    rng = random.Random(1)
    parameters = np.random.default_rng(1).normal(size=4 + 8)
    model = ChainCrf(parameters[:4].tolist(), parameters[4:].reshape(2, 2, 2).tolist())
    chains = [
        LinearChain(
            *(
                [rng.randrange(upper_bound) for _ in range(n)]
                for upper_bound in (16, 2, 2)
            )
        )
        for n in [1, 2, 3, 5, 7, 7] * 4
    ]

    def score(chain, labels):
        positive_features = itertools.compress(chain.features, labels)
        emission_score = sum(
            parameters[bit] * (bits >> bit & 1)
            for bits in positive_features
            for bit in range(4)
        )
        return emission_score + sum(
            model.transitions[j][a][b]
            for j, a, b in zip(chain.joined[1:], labels, labels[1:])
        )

    expected_loss = 0
    for chain in chains:
        scores = {
            labels: score(chain, labels)
            for labels in itertools.product([0, 1], repeat=len(chain.features))
        }
        assert tuple(model.viterbi(chain)) == max(scores, key=scores.get)
        expected_loss += np.logaddexp.reduce(list(scores.values())) - score(
            chain, chain.labels
        )
    objective = negative_log_likelihood(chains, 4, ridge=0)
    loss, gradient = objective(parameters)
    assert loss == pytest.approx(expected_loss)
    numerical_gradient = [
        (objective(parameters + step)[0] - loss) / 1e-6 for step in 1e-6 * np.eye(12)
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-3)


def test_extracts_article_from_handwritten_layouts(spark, extractor):
    text_by_layout = dict(
        zip(LAYOUTS, extract_texts(spark, extractor, LAYOUTS.values()))
    )
    assert text_by_layout == dict.fromkeys(LAYOUTS, "\n".join(ARTICLE_LINES))


def test_hint_words_in_class_or_id_do_not_drop_article(spark, extractor):
    layouts = [
        f'<article class="post {{}}">{BODY_HTML}</article>',
        f'<div id="{{}}">{BODY_HTML}</div>',
        f'<article>{BODY_HTML.replace("</h1>", "</h1><div class={}>")}</div></article>',
        f'<article>{HEAD}<section id="{{}}-in-practice">{LATE}</section></article>',
        f'<div>{HEAD}<div class="with-{{}}">{LATE}</div></div>',
    ]
    page_template = f'<nav>{NAV_LINKS_HTML}</nav>{{}}<div id="comments">{COMMENTS_HTML}</div><footer>{BOILERPLATE_TEXTS[0]}</footer>'
    cases = list(
        itertools.product(range(len(layouts)), " ".join(HINT_WORDS.values()).split())
    )
    extracted_texts = extract_texts(
        spark,
        extractor,
        [page_template.format(layouts[index].format(word)) for index, word in cases],
    )
    assert [
        case
        for case, text in zip(cases, extracted_texts)
        if text != "\n".join(ARTICLE_LINES)
    ] == []


def test_accuracy_on_sites_not_used_for_feature_design(spark, extractor):
    extracted_lines = [
        text.split("\n")
        for text in extract_texts(spark, extractor, other_sites.PAGES.values())
    ]
    assert all(set(other_sites.MAIN_LINES) <= set(lines) for lines in extracted_lines)
    assert sum(
        lines == other_sites.MAIN_LINES for lines in extracted_lines
    ) >= 0.85 * len(extracted_lines)


def test_training_pages_are_not_truncated(spark):
    page = f"<article><p>{'x' * 100_000}</p></article>"
    assert_same_rows(
        build_pseudo_labelled_pages(table(spark, [(page,)], "html string"), layouts=0),
        [(page, "x" * 100_000)],
    )


def test_accuracy_on_held_out_layouts(spark, extractor):
    layouts = [
        RandomLayout(generate_words(seed, 3000), seed) for seed in range(10_000, 10_300)
    ]
    extracted_texts = extract_texts(
        spark, extractor, [layout.html for layout in layouts]
    )
    pairs = [
        (set(text.split("\n")), set(layout.main_text.split("\n")))
        for text, layout in zip(extracted_texts, layouts)
    ]
    assert sum(len(a & b) for a, b in pairs) >= 0.93 * sum(len(a | b) for a, b in pairs)


def test_handles_null_empty_duplicate_and_long_pages(spark, extractor):
    long_article = [generate_prose(seed, 30) for seed in range(5000)]
    pages = [
        None,
        "",
        "<html></html>",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        BODY_HTML,
        BODY_HTML,
        "<article><p>" + "<p>".join(long_article),
    ]
    assert extract_texts(spark, extractor, pages) == [""] * 4 + [
        "\n".join(ARTICLE_LINES)
    ] * 2 + ["\n".join(long_article)]


def test_learns_main_text_from_training_labels(spark):
    pages = [
        (
            f"<article>{generate_prose(n)}</article><footer>{generate_prose(-n - 50)}</footer>",
            generate_prose(-n - 50),
        )
        for n in range(30)
    ]
    extractor = MainTextExtractor.fit(
        table(
            spark, pages + [(None, "a"), ("a", None)], "html string, main_text string"
        )
    )
    assert extract_texts(
        spark,
        extractor,
        [
            f"<article>{BOILERPLATE_TEXTS[0]}</article><footer>{BOILERPLATE_TEXTS[1]}</footer>"
        ],
    ) == [BOILERPLATE_TEXTS[1]]


def test_extracts_exact_article_text_from_sample_data(spark, data_root):
    expected = []
    for page_id, url, page in read_rows(
        f"{data_root}/sf0.1", "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.main_texts(spark, f"{data_root}/sf0.1"), expected)


@pytest.mark.parametrize(
    "pages", [[], [(None, None, None)] * 2, [(1, "u", LAYOUTS["blog"])]]
)
def test_handles_little_or_no_training_data(spark, tmp_path, pages):
    expected = [
        (page_id, url, "\n".join(ARTICLE_LINES) if page else "")
        for page_id, url, page in pages
    ]
    assert_same_rows(
        queries.main_texts(spark, write_tables(tmp_path, pages=pages)).drop("n_chars"),
        expected,
    )
