from grosz.llm.html_tree import blocks
from grosz.llm.main_text import extract

SCHEMA = "page_id long, url string, html string"
STORY = "It was a long day for the crew, and nobody had slept well since they left the harbour."


def page(body, aside="Read more of this on our other pages, every day, at no cost to you at all."):
    return f"""<html><body><header>Daily <b>News</b></header><nav><ul><li><a href=/>Home</a><li>Sport</ul></nav>
    <div class="post-{len(body)} story"><h2>Title &amp; all</h2>{body}
      <div id="comments"><p>First comment, which is longer than all of the article, and says little of use.</div>
      <form>Search <input></form></div>
    <div class="sidebar">{aside * 3}</div><footer>&copy; us</footer><script>if (a < b) "<p>x</p>"</script></body></html>"""


def texts(spark, rows):
    return {r["page_id"]: r["text"] for r in extract(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_articles_are_cut_out_of_a_template(spark):
    body = f"<p>{STORY}\n  It&nbsp;rained.<p>Second<br>part <!-- <p>no</p> --> &lt;b&gt;<ul><li>One<li>Two</ul>"
    rows = [(k, f"https://a.example/{k}", page(body)) for k in range(5)]
    # Little text of its own: only the other pages of the host tell where the article is.
    rows.append((9, "http://A.example:80/x", page("<p>Short.</p>")))
    got = texts(spark, rows)
    assert got[0] == f"Title & all\n{STORY} It rained.\nSecond part <b>\nOne\nTwo"
    assert got[9] == "Title & all\nShort."


def test_articles_in_several_containers_stay_whole(spark):
    long = f"<p>{STORY * 9}</p>"
    split = f"<div class=content><section class=a>{long}</section><section class=b><p>{STORY * 8}</p></section></div>"
    headed = f"<div class=content><h1>Title</h1><p>Intro.</p><div class=text>{long}</div></div>"
    deep = f"<article><h1>Title</h1><p>Intro.</p><div class=x><div class=y>{long}</div></div></article>"
    rows = [(k, f"https://{k}.example/", f"<body>{b}<p>Imprint</p></body>") for k, b in enumerate((split, headed, deep))]
    whole = f"Title\nIntro.\n{STORY * 9}"
    assert texts(spark, rows) == {0: f"{STORY * 9}\n{STORY * 8}", 1: whole, 2: whole}


def test_odd_pages(spark):
    rows = [
        (1, None, None), (2, "", ""), (3, "https://b.example/", "plain words"), (4, "x", "<p>open <b>end"),
        (5, "https://b.example/", "<article><p>a\U0001f600b</p></article><p title='a>b'>out"), (5, None, "<nav>Menu</nav>"),
        (6, "https://c.example/", "<p>" + "word " * 200_000), (7, "https://c.example/", "<div " * 2000 + "<!-- x"),
    ]
    got = extract(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS host", "2 AS paths", "3 AS text")).collect()
    by_text = sorted((r["page_id"], r["text"][:20], r["n_chars"]) for r in got if r["page_id"] != 7)
    assert by_text == [
        (1, "", 0), (2, "", 0), (3, "plain words", 11), (4, "open end", 8), (5, "", 0), (5, "a\U0001f600b", 3),
        (6, "word word word word ", 999_999),
    ]
    assert extract(spark.createDataFrame([], SCHEMA)).count() == 0


def test_elements_left_open_end_where_html_says_so():
    found = blocks("<body><ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f</table><p>g<div>h")
    assert [(b.text, b.inside[-1].path) for b in found] == [
        ("a", "body/ul/li"), ("b", "body/ul/li/ul/li"), ("c", "body/ul/li"), ("d", "body/table/tr/td"),
        ("e", "body/table/tr/td"), ("f", "body/table/tr/td"), ("g", "body/p"), ("h", "body/div"),
    ]


def test_layout_and_state_names_do_not_make_text_unwanted():
    wanted = [
        "<body class='right-sidebar'>", "<body class=no-sidebar>", "<article class='post comments-open'>",
        "<div class='content with-sidebar'>", "<div class='entry comments-closed'>",
    ]
    assert [blocks(f"{start}<p>text")[0].inside[-1].unwanted for start in wanted] == [False] * 5
    unwanted = ["<div class=sidebar>", "<div class='comments comments-open'>", "<div id=right-sidebar>"]
    assert [blocks(f"{start}<p>text")[0].inside[-1].unwanted for start in unwanted] == [True] * 3
