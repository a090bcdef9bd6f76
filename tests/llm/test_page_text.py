"""Main texts of made-up sites whose articles are known."""

import random

from ludex.llm import page_text
from ludex.llm.html_text import read_page
from tests.llm.conftest import WORDS

SCHEMA = "page_id long, url string, html string, host string, text string"


def texts(spark, rows):
    got = page_text.extract_main_texts(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)).collect()
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    return {r.page_id: r.text for r in got}


def test_template_is_learned_where_nothing_is_named(spark):
    draw = random.Random(4)
    rows, expected = [], {}
    for i in range(60):
        title, *parts = (" ".join(draw.choices(WORDS, k=n)) for n in (4, 30, 20, 25))
        extra = "<div><b>Summer</b> news for all readers</div>" if i % 4 == 0 else ""
        links = "".join(f"<li><a href=/{w}>{w}</a>" for w in draw.choices(WORDS, k=5))
        rows.append((i, f"http://site.example/{i}", f"<title>{title}</title><body><div>Welcome to our site</div>{extra}<ul>{links}</ul>"
                     f"<section><h1>{title}</h1><p>{'<p>'.join(parts)}</section><div>All rights reserved</div>"))
        expected[i] = "\n".join([title, *parts])
    # copies of one article are no template
    rows += [(100 + i, f"http://copies.example/{i}", "<title>One</title><h1>One</h1><p>The same text") for i in range(30)]
    expected |= {100 + i: "One\nThe same text" for i in range(30)}
    assert texts(spark, rows) == expected


def test_named_parts_are_left_out(spark):
    page = ("<html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body class='with-sidebar'>"
            "<header><h1>Site</h1></header><nav><p>Menu</nav><div id=cookieNotice>Cookies?</div><main><article><header><h1>Head &amp;\n line</h1></header>"
            "<p>One<br>two&nbsp; <b>th</b>ree<!-- no --><div class='ad box'>Buy</div><ul><li>a<li>b</ul><table><tr><td>1<td>2</table>"
            "<form><p>Name</form></article><section id=comments><article><p>First!</article></section></main><aside>More</aside><footer>End</footer>")
    rows = [(1, "http://a.example/", page), (2, None, None), (3, "", ""), (4, "http://b.example", "only < text & more"),
            (5, "http://c.example", "<div>" * 3000 + "deep" + "</div>" * 3000), (5, "http://c.example", "<p title=it's>x</p> it's <a href='"),
            (6, "http://d.example", "<p>" + "word " * 200_000)]
    got = texts(spark, [r for i, r in enumerate(rows) if i != 5])
    assert got == {1: "Head & line\nOne two three\na\nb\n1\n2", 2: "", 3: "", 4: "only < text & more", 5: "deep", 6: ("word " * 200_000).strip()}
    assert texts(spark, [rows[5]]) == {5: "x\nit's"}
    assert texts(spark, []) == {}


def test_alignment_finds_the_largest_common_tree():
    def tree(html):
        page = read_page(html)
        return page.parents, page.labels

    page, base = tree("<div>a</div><section><p>x</section><div><h1>t</h1></div>"), tree("<section><p>x</section><div><h1>t</h1><p>y</div>")
    assert page_text.align(*page, *base) == [0, None, 1, 2, 3, 4]
    assert page_text.align(*base, *base) == list(range(len(base[0])))
