"""Page text and personal data on made-up pages, addresses and keys."""

import random
import re
from collections import Counter
from html.parser import HTMLParser

from corpus import documents, prose, words

from playmetrics.llm import html_text, personal_data

SENTENCE = "The cat was on the mat and it is not in the house of the man who had it. "


def test_marked_article_without_its_surroundings():
    page = f"""<!doctype html><html><head><title>No</title><style>p{{}}</style><script>if (a < b) "</p>"</script></head><body>
    <header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>hidden</p> -->
    <div class="cookie-notice"><p>{SENTENCE * 4}</p></div>
    <article><header><h1>Title &amp; more</h1></header><p>First&nbsp;<b>bold</b>\n line<br>goes on.<p>2 &lt; 3
    <form><p>Name</p><input></form><div id='comments'><p>{SENTENCE * 4}</p></div><p title="a > b">Last.</article>
    <aside><p>{SENTENCE * 4}</p></aside><footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page) == "Title & more\nFirst bold line goes on.\n2 < 3\nLast."


def test_unmarked_page_by_block_rules():
    page = f"<h2>Heading</h2><p>{SENTENCE * 4}</p><p>Short.</p><p>{SENTENCE * 3}</p><p>{' '.join(words(60, 1))}</p><ul><li><a href=x>{SENTENCE}</a></ul><p>All rights"
    kept = ["Heading", (SENTENCE * 4).strip(), "Short.", (SENTENCE * 3).strip()]
    assert html_text.main_text(page) == "\n".join(kept)


def test_broken_markup_ends():
    for page in ("<", "<p", "<p class='x", "<!--", "<script>x", "a < b", "</div></div>text", "<div " + "a='" * 5_000):
        assert isinstance(html_text.main_text(page), str)
    assert html_text.main_text(None) == html_text.main_text("") == ""


PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def test_pattern_spans_match_plain_searches():
    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        if kind == 1:
            return all(int(part) <= 255 for part in match.split("."))
        if kind == 2:
            return 14 <= len(digits) <= 19 and personal_data.luhn(digits)
        return kind == 0 or 10 <= len(digits) <= 15

    draw = random.Random(7)
    texts = ["".join(draw.choices("ab1205. @-+()_", k=60)) for _ in range(3_000)] + ["4111 1111-1111 1111", "x.y@a.b_c@d.ef", "1.2.3.4.5.6.7.8"]
    for text in texts:
        expected = [(m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if valid(k, m[0])]
        assert personal_data.pattern_spans(text) == sorted(expected)


def test_luhn():
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")


def test_labelers_learn_which_candidates_are_private(spark):
    # All keys are random digits made for the test.
    key = lambda i: f"{random.Random(i).getrandbits(160):040x}"
    texts = [prose(20, i) + (f' token = "{key(i)}" ' if i % 2 else f" commit {key(i)[:22]} ") + prose(20, -i) for i in range(200)]
    rows = personal_data.find_personal_data(documents(spark, texts + ["mail a@b.co"])).collect()
    found = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"] : s["end"]]) for s in r["spans"]] for r in rows if r["doc_id"] < 200}
    assert all(found[i] == [("secret", key(i))] for i in range(1, 200, 2))
    assert not any(found[i] for i in range(0, 200, 2))


def test_keys_with_few_digits_are_found(spark):
    # All keys are random characters made for the test; every other one has no digit at all.
    key = lambda i: "".join(random.Random(i).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=19)) + "7" * (i % 4 == 1)
    texts = [prose(20, i) + (f" token: {key(i)} " if i % 2 else " donaudampfschifffahrt ") + prose(20, -i) for i in range(200)]
    rows = personal_data.find_personal_data(documents(spark, texts)).collect()
    found = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"] : s["end"]]) for s in r["spans"]] for r in rows}
    assert found == {i: [("secret", key(i))] if i % 2 else [] for i in range(200)}


def test_estimate_truth_trusts_labelers_that_agree():
    draw = random.Random(5)
    votes = []
    for _ in range(4_000):
        truth = draw.random() < 0.4
        votes.append("".join("yn"[(draw.random() < right) != truth] for right in (0.9, 0.85, 0.8, 0.55)))
    patterns = sorted(set(votes))
    chances = dict(zip(patterns, personal_data.estimate_truth(patterns, personal_data.np.array([votes.count(p) for p in patterns]))))
    assert chances["yyyn"] > 0.9 and chances["nnny"] < 0.1 and chances["yynn"] > 0.5


class ArticleBlocks(HTMLParser):
    """Plain reading of a page whose article holds nothing but its own text."""

    def __init__(self, html):
        super().__init__()
        self.inside, self.found = 0, [""]
        self.feed(html)
        self.close()
        self.texts = [text for text in (" ".join(block.split()) for block in self.found) if text]

    def _tag(self, tag, step):
        self.inside += step * (tag == "article")
        if tag == "br":
            self.found[-1] += " "
        elif tag not in ("a", "b", "i", "em", "strong", "span", "code", "u"):
            self.found.append("")

    def handle_starttag(self, tag, attrs):
        self._tag(tag, 1)

    def handle_endtag(self, tag):
        self._tag(tag, -1)

    def handle_data(self, data):
        if self.inside > 0:
            self.found[-1] += data


def test_block_rules_find_the_articles_of_whole_pages(spark, data_root):
    """Pages give their article exactly, and nearly all of it if nothing marks it as one."""
    pages = [row["html"] for row in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").select("html").collect()]
    blocks = kept = foreign = 0
    for html in pages:
        article = ArticleBlocks(html).texts
        assert html_text.main_text(html) == "\n".join(article)
        unmarked = Counter(html_text.main_text(re.sub("</?article[^>]*>", "", html)).split("\n"))
        blocks, kept, foreign = blocks + len(article), kept + (unmarked & Counter(article)).total(), foreign + (unmarked - Counter(article)).total()
    assert kept >= 0.9 * blocks and foreign <= 0.01 * blocks


def test_blocks_are_decided_by_stop_words_length_and_links():
    menu = "".join(f"<p><a href=x>{word} and the</a></p>" for word in "abcdefgh")
    listing = "<p>" + "zork blim quax " * 20 + "</p>"
    story = f"<h2>Short title</h2><p>{SENTENCE * 4}</p><p>Short.</p>"
    assert html_text.main_text(menu + listing + story + listing) == f"Short title\n{(SENTENCE * 4).strip()}\nShort."
