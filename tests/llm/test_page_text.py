from chorus.llm.page_text import PageReader, main_texts

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()


def article(i, n):
    return [" ".join(WORDS[(i * 7 + j * 3 + k) % 10] + str(i) for k in range(12)) for j in range(n)]


def rich(i):
    """A made-up page with all that is not its article."""
    body = article(i, 1 + i % 4)
    page = f"""<!doctype html><html><head><title>T{i}</title><style>p{{}}</style></head><body class="home">
    <header><a href="/">Site</a> Welcome</header><nav><ul><li><a href="/{i}">Menu {i}</a></li><li><a href="/b">More</a></li></ul></nav>
    <div class="cookie-notice"><p>We use cookies {i}</p></div>{'<div class="ad">Buy ' + str(i) + '</div>' if i % 2 else ''}
    <div id="content"><h1>Head &amp; line {i}</h1><!-- no -->{''.join(f'<p>{x}<br>&eacute;  <b>bold</b>' for x in body)}<script>var x = "<p>no</p>";</script>
    <p class="tag">Printed on recycled paper</p><form><p>Your name {i}</p><input name=q></form></div>
    <div class="sidebar"><p>Popular {i}</p></div><section id="comments"><p>Great post {i}, thanks to you all for it</p></section>
    <footer>&copy; Site {i}</footer></body></html>"""
    return page, "\n".join([f"Head & line {i}", *(f"{x} é bold" for x in body)])


def plain(i):
    body = article(i, 2)
    return f"<html><body><nav><a>x{i}</a></nav><article><h1>H{i}</h1><p><b>{body[0]}<br><p>{body[1]}</p></article><footer>f{i}", "\n".join([f"H{i}", *body])


def test_articles_of_two_hosts(spark):
    rows, want = [], {}
    for i in range(24):
        for k, (host, make) in enumerate((("a.example", rich), ("b.example", plain))):
            page, text = make(i)
            rows.append((2 * i + k, f"http://{host}/{i}", page, "old"))
            want[2 * i + k] = text
    rows += [(100, None, None, ""), (101, "http://[broken", "", ""), (102, None, "just text", None), rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(4)
    got = main_texts(pages).collect()
    assert len(got) == len(rows)
    assert {r.page_id: r.text for r in got} == want | {100: "", 101: "", 102: "just text"}
    assert main_texts(pages.limit(0)).count() == 0


def texts_of(spark, pages, url="http://c.example/{}"):
    rows = [(i, url and url.format(i), page) for i, page in enumerate(pages)]
    return [r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_every_layout_of_a_host_has_its_article(spark):
    layouts = [
        '<body class="single"><article class="post category-news">{}</article>',
        '<body class="home"><article class="post category-sport">{}</article>',
        '<body class="page"><div id="content">{}</div>',
        "<body><main><section>{}</section></main>",
    ]
    bodies = [article(i, 3) for i in range(32)]
    pages = [layouts[i % 4].format("".join(f"<p>{x}</p>" for x in body)) + f"<footer>f{i}</footer>" for i, body in enumerate(bodies)]
    want = ["\n".join(x) for x in bodies]
    assert texts_of(spark, pages) == want
    assert texts_of(spark, pages, url=None) == want


def test_names_and_links_do_not_hide_the_article(spark):
    layouts = [
        '<body><div class="has-sidebar"><div class="text"><h1>{h}</h1>{b}</div><div class="sidebar"><p>Popular {h}</p></div></div>',
        '<body><article class="post comments-open"><h1><a href="/x">{h}</a></h1>{b}<ul><li><a href="/y">Source {h}</a></li></ul></article>',
        '<body><form><div id="content"><h2><a href="/x">{h}</a></h2>{b}</div></form>',
    ]
    comments = '<section id="comments">' + "".join(f"<article class='comment'><p>{x}</p></article>" for x in article(99, 9)) + "</section>"
    pages, want = [], []
    for i in range(12):
        body = article(i, 2)
        pages.append(layouts[i % 3].format(h=f"Head {i}", b="".join(f"<p>{x}</p>" for x in body)) + comments)
        want.append("\n".join([f"Head {i}", *body, *([f"Source Head {i}"] if i % 3 == 1 else [])]))
    assert texts_of(spark, pages) == want


def test_fixed_text_beside_paragraphs_is_template(spark):
    bodies = [article(i, 1 + i % 3) for i in range(12)]
    fixed = "<p>Printed on recycled paper</p>"
    pages = ["<body><article>" + "".join(f"<p>{x}</p>" for x in body[:1]) + fixed + "".join(f"<p>{x}</p>" for x in body[1:]) + "</article>" for body in bodies]
    assert texts_of(spark, pages) == ["\n".join(x) for x in bodies]
    assert texts_of(spark, pages[:1] * 5) == ["\n".join([bodies[0][0], "Printed on recycled paper"])] * 5  # copies of one page tell nothing


def test_shared_headline_stays_in_the_article(spark):
    bodies = [article(i, 2) for i in range(6)]
    pages = [f"<body><h1>Site</h1><article><h1>Weekly notes</h1>{''.join(f'<p>{x}</p>' for x in body)}</article>" for body in bodies]
    assert texts_of(spark, pages) == ["\n".join(["Weekly notes", *x]) for x in bodies]


def test_broken_markup_neither_hides_text_nor_shows_as_text():
    read = lambda page: [text for _, text, _ in PageReader().blocks(page)]
    # Made-up pages, each with something that browsers forgive.
    assert read("<html><head><title>T</title><body><p>one</p>") == ["one"]
    assert read("<html><head><meta charset=x><title>T</title><p>one<p>two") == ["one", "two"]
    assert read('<p>a</p><svg class="i" /><p>b</p><svg><text>no</text></svg><p>c') == ["a", "b", "c"]
    assert read("<p title=it's>one</p><p>it's two</p>") == ["one", "it's two"]
    assert read('<p title="a > b" class=\'x > y\'>one</p><a href="x" ">two</a>') == ["one", "two"]
    assert read("<p>one</p><select><option>x<p>two</p>") == ["one", "x", "two"]
    assert read("<p>one</p><script>var x = '<p>no</p>'") == ["one"]
    assert read('<p>1 < 2 and 3 <4</p><p class="cut') == ["1 < 2 and 3 <4"]
    assert read("<svg>" * 20_000 + "x" + '<p a="' * 20_000) == ["x"]
