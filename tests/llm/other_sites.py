"""Hand-written, synthetic HTML pages that mimic common website layouts.

They form a held-out set for evaluating the extractor on layouts absent from its training data, and were written after
its features were designed.
"""

from tests.llm.corpus import generate_prose

TITLE = "How the ferry came back"
PART = "What happens next"
TEXT = [
    generate_prose(200 + i, n_words) for i, n_words in enumerate([35, 70, 18, 55, 44])
]
MAIN_LINES = [TITLE, *TEXT[:3], PART, *TEXT[3:]]

H1 = f"<h1>{TITLE}</h1>"
EARLY, LATE = (
    "".join(f"<p>{text}</p>" for text in section) for section in (TEXT[:3], TEXT[3:])
)
ARTICLE_HTML = f"{EARLY}<h2>{PART}</h2>{LATE}"
A, B, C = (generate_prose(300 + i, n_words) for i, n_words in enumerate([22, 31, 14]))
NAV_ITEMS_HTML = "".join(
    f'<li><a href="/{n}">{word}</a></li>'
    for n, word in enumerate(["Start", "Travel", "Our team", "Jobs"])
)

PAGES = {
    "blog_theme": f"""<div id="page" class="site"><header id="masthead"><p class="site-title"><a href="/">Tides</a></p>
        </header><div id="primary" class="content-area"><main id="main"><article id="post-7"
        class="post-7 type-post category-advertising tag-cookies"><header class="entry-header">{H1}</header>
        <div class="entry-content">{ARTICLE_HTML}</div><footer class="entry-footer"><a href="/t">Travel</a></footer></article>
        <div id="comments" class="comments-area"><ol class="comment-list"><li class="comment even"><div
        class="comment-body"><div class="comment-author">Kim says:</div><p>{A}</p></div></li></ol></div></main></div>
        <div id="secondary" class="widget-area"><section class="widget widget_text"><p>{B}</p></section></div></div>""",
    "encyclopedia": f"""<div id="wk-navigation"><ul>{NAV_ITEMS_HTML}</ul></div><div id="content" role="main">{H1}<div
        id="bodyContent"><div class="wk-parser-output">{EARLY}<h2 id="Navigation">{PART}</h2>{LATE}</div></div></div>
        <div id="footer"><ul><li>{C}</li></ul></div>""",
    "manual": f"""<nav class="nav-side"><ul>{NAV_ITEMS_HTML}</ul></nav><section class="nav-content-wrap"><div class="document">
        <section id="sharing-files">{H1}{EARLY}<section id="login"><h2>{PART}</h2>{LATE}</section></section></div>
        <footer><p>&copy; Somebody.</p></footer></section>""",
    "journal": f"""<header><ul>{NAV_ITEMS_HTML}</ul></header><main>{H1}<section id="related-work">{EARLY}</section><section
        class="sec discussion"><h2>{PART}</h2>{LATE}</section></main><aside><p>{A}</p></aside>""",
    "newspaper": f"""<div class="c-consent-banner"><p>{A}</p><button>Agree</button></div><div class="l-header"><ul>
        {NAV_ITEMS_HTML}</ul></div><article class="story story--no-ads"><div class="story__head">{H1}</div><div
        class="story__body">{EARLY}<div class="c-ad c-ad--inline"><span>Advertisement</span></div><h2>{PART}</h2>{LATE}
        </div><div class="story__share"><a href="/m">Mail</a> <a href="/p">Print</a></div></article><div
        class="c-more-stories"><h3>Read on</h3><ul>{NAV_ITEMS_HTML}</ul></div><div class="l-footer"><p>{C}</p></div>""",
    "grid": f"""<nav class="navbar navbar-dark"><ul>{NAV_ITEMS_HTML}</ul></nav><div class="container"><div class="row"><div
        class="col-md-8 margin-top">{H1}{ARTICLE_HTML}</div><div class="col-md-4"><div class="card"><h5>Archive</h5><ul>{NAV_ITEMS_HTML}
        </ul></div></div></div></div><footer class="text-muted"><p>{C}</p></footer>""",
    "utility_classes": f"""<div class="sticky top-0 flex"><ul>{NAV_ITEMS_HTML}</ul></div><main class="mx-auto"><h1
        class="text-3xl">{TITLE}</h1><div class="prose text-gray-700">{ARTICLE_HTML}</div></main><div
        class="fixed bottom-0"><p class="text-sm">{C}</p><button>Close</button></div>""",
    "hashed_classes": f"""<div id="root"><div class="css-1x9a"><ul>{NAV_ITEMS_HTML}</ul></div><div class="css-77qz"><div
        class="css-0b">{H1}</div><div class="css-k2">{ARTICLE_HTML}</div></div><div class="css-z1"><ul>{NAV_ITEMS_HTML}</ul></div>
        </div>""",
    "policy": f"""<div class="topbar"><ul>{NAV_ITEMS_HTML}</ul></div><div class="legal">{H1}<section id="cookies">{EARLY}
        </section><section id="advertising"><h2>{PART}</h2>{LATE}</section></div><div class="copyright">{C}</div>""",
    "page_in_a_form": f"""<form id="form1"><div id="ctl00_Header"><ul>{NAV_ITEMS_HTML}</ul></div><div id="ctl00_Body">{H1}{ARTICLE_HTML}
        </div><div id="ctl00_Footer">&copy; 2009 Somebody</div></form>""",
    "opinion": f"""<nav>{NAV_ITEMS_HTML}</nav><article class="comment-piece tone-comment">{H1}<div class="comment-body">{ARTICLE_HTML}
        </div></article><section id="responses"><h2>Readers reply</h2><article><b>Kim</b><p>{A}</p></article><article>
        <b>Lee</b><p>{B}</p></article></section>""",
    "letter": f"""<table class="newsletter"><tr><td class="logo"><a href="/">Tides</a><tr><td>{H1}{ARTICLE_HTML}<tr><td
        class="footer"><p>{C}</p><a href="/u">Unsubscribe</a></table>""",
    "teasers": f"""<header>{NAV_ITEMS_HTML}</header><main><article>{H1}{ARTICLE_HTML}</article><section class="related-posts"><article>
        <h3><a href="/1">Another crossing</a></h3><p>{A}</p></article><article><h3><a href="/2">Old boats</a></h3>
        <p>{B}</p></article></section></main>""",
    "sidebar_first": f"""<h1><a href="/">Tides</a></h1><div id="wrapper" class="has-sidebar"><div id="sidebar"><h3>About
        me</h3><p>{B}</p><ul>{NAV_ITEMS_HTML}</ul></div><div id="col2"><h2>{TITLE}</h2>{ARTICLE_HTML}</div></div>""",
}
