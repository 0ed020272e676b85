"""Main text of web pages: the best-scoring contiguous run of words and tags.

A page is read as a sequence of words and tags.  Words score positive and tags
negative; the run with the largest sum is the content region, found in one linear
scan.  Menus, forms, adverts and the like count nothing, with their tags: their words
are left out of the text, and an article goes on behind one that interrupts it.  The
weights come from labelled pages: those that mark their own article, where it is
known which words and tags lie inside.  A tag that mostly stands outside articles
costs more than one that structures text.

The text is the region's blocks in page order, joined by blank lines.  Character
references are decoded and white space inside a block becomes one space.

Defined results for odd input: null or empty html and pages without words give an
empty text; unclosed and stray tags are read as they stand; repeated rows give
equal rows; a table without labelled pages uses equal weights.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED_PAGES = 2_000  # pages the weights are fitted on, at most
TAG_COST = 20.0         # of a tag that never stands inside an article
UNSEEN_TAG = -0.5       # a tag that no labelled page has

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|([^<]+|<)", re.S | re.I)
BLOCKS = set("p div h1 h2 h3 h4 h5 h6 li ul ol dl dt dd tr td th table blockquote pre section article main figure "
             "figcaption hr header footer nav aside form body title address details summary".split())
VOID = set("br hr img input meta link area base col embed source track wbr".split())
SELF_CLOSED = re.compile(r"(?:^|[\s\"'])/\Z")  # the slash of an unquoted address, as in <form action=/>, closes nothing
# Elements whose words are not part of an article.
OUTSIDE = set("head title nav header footer aside form button select menu dialog".split())
# The same, told by a whole class, role or id of a block: one of these names, alone or among words for a place or part.
# A name with any other word in it, such as related-work or social-history, says what the text is about.
OUTSIDE_WORDS = (
    r"(?:ads?|advert|adverts|advertisement|advertising|sponsor|sponsored|promo|promotion|banner|cookies?|consent|notice|popup|"
    r"modal|newsletter|subscribe|share|sharing|social|related|recommended|sidebar|nav|navbar|navigation|menu|breadcrumbs?|"
    r"footer|header|masthead|comments?|replies|respond|disqus|search|login|pagination|complementary|contentinfo|toolbar)")
PLACES = (r"(?:site|page|main|top|bottom|left|right|global|sticky|inline|primary|secondary|user|reader|post|posts|articles|stories|"
          r"links?|list|items?|box|bar|slot|unit|block|area|section|container|wrapper|widget|form|buttons?|icons?|signup|thread|\d+)")
OUTSIDE_NAME = re.compile(rf"(?:{PLACES}[_-])*{OUTSIDE_WORDS}(?:[_-](?:{PLACES}|{OUTSIDE_WORDS}))*", re.I)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
WHOLE_PAGE = set("html body article main".split())
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"share|social|related|recommended|sidebar|nav|navbar|navigation|menu|breadcrumbs?|footer|header|masthead|comments?|"
    r"replies|respond|disqus|search|login|pagination|complementary|contentinfo|toolbar)(?=$|[\s_-])", re.I)
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _named_outside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether the names of an element say that its words are not part of an article.

    Headings and inline elements are never judged by names, nor are sections of an
    article by their id, which is the address of a chapter.
    """
    if not attributes or name not in BLOCKS or name in HEADINGS or name in WHOLE_PAGE or in_article and name == "header":
        return False
    return any(OUTSIDE_NAME.fullmatch(word) for kind, *value in NAMES.findall(attributes)
               if not (in_article and name == "section" and kind.lower() == "id") for word in "".join(value).split())


def read_page(page: str) -> list[tuple[str, str, bool, bool]]:
    """Tokens of a page: (tag name or '', text, inside an outside element, in a link)."""
    tokens: list[tuple[str, str, bool, bool]] = []
    stack: list[tuple[str, bool]] = []  # open elements that matter: outside ones, links and their containers
    outside = links = 0
    for found in TOKEN.finditer(page):
        closing, name, attributes, text = found.group(2, 3, 4, 5)
        if text is not None:
            tokens.append(("", text, outside > 0, links > 0))
        elif name:
            name, ends = name.lower(), False  # whether the tag closes an outside element, and so belongs to it
            if closing:
                if any(name == n for n, _ in stack):
                    while True:
                        n, out = stack.pop()
                        outside -= out
                        links -= n == "a"
                        if n == name:
                            break
                    ends = out
            elif name not in VOID and not SELF_CLOSED.search(attributes):
                if name in BLOCKS and stack and stack[-1][0] == "p":  # a new block ends a paragraph
                    outside -= stack.pop()[1]
                in_article = any(n == "article" for n, _ in stack)
                out = name in OUTSIDE and not (name == "header" and in_article) or _named_outside(name, attributes, in_article)
                if out or name != "p":  # other paragraphs need no closing tag and change nothing
                    stack.append((name, out))
                    outside += out
                    links += name == "a"
            tokens.append((("/" if closing else "") + name, "", outside > 0 or ends, links > 0))
    return tokens


def _kind(tag: str, link: bool) -> str:
    """What a weight belongs to: a tag, or a word in a link or not."""
    return tag or ("linked word" if link else "word")


def count_labelled(page: str) -> Counter:
    """Tokens of a page that marks one article, by kind and by whether they lie in it."""
    tokens = read_page(page)
    marks = [i for i, t in enumerate(tokens) if t[0] in ("article", "/article")]
    counts: Counter = Counter()
    if len(marks) == 2:
        for i, (tag, text, outside, link) in enumerate(tokens):
            if not outside:
                counts[_kind(tag, link), marks[0] < i < marks[1]] += 1 if tag else len(text.split())
    return counts


def fit_weights(pages: DataFrame, labelled_pages: int = LABELLED_PAGES) -> dict[str, float]:
    """Weight of each kind of token, from a sample of pages that mark their article.

    The sample is the ``labelled_pages`` different pages with the smallest hashes.
    They are read where they lie; only hashes and counts are moved.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, kind, inside, n) for key, page in zip(batch["page"], batch["html"])
                    for (kind, inside), n in count_labelled(page).items()]
            yield pd.DataFrame(rows, columns=["page", "kind", "inside", "n"])

    labelled = pages.filter(F.col("html").contains("</article>")).select(F.xxhash64("html").alias("page"), "html")
    last = labelled.select("page").distinct().orderBy("page").limit(labelled_pages).agg(F.max("page")).first()[0]
    counts = labelled.filter(F.col("page") <= F.lit(last)).mapInPandas(count, "page bigint, kind string, inside boolean, n bigint") \
        .distinct().groupBy("kind").agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n")) \
        .collect()  # kinds of tags in the sample, not pages
    weights = {}
    for row in counts:
        share = (row["inside"] + 1) / (row["n"] + 1)
        weights[row["kind"]] = share if row["kind"].endswith("word") else -(1 - share) * TAG_COST
    return weights


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text of the best-scoring region of a page."""
    tokens = read_page(page or "")
    best = total = 0.0
    start = first = last = 0
    for i, (tag, text, outside, link) in enumerate(tokens):
        if outside:
            continue
        if tag:
            total += weights.get(_kind(tag, link), UNSEEN_TAG)
        else:
            total += len(text.split()) * weights.get(_kind(tag, link), 1.0)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, first, last = total, start, i + 1
    blocks, held = [], []
    for tag, text, outside, _ in [*tokens[first:last], ("p", "", False, False)]:
        if tag.lstrip("/") in BLOCKS:
            blocks.append(" ".join(html.unescape("".join(held)).split()))
            held = []
        elif tag == "br":
            held.append(" ")
        elif not outside:
            held.append(text)
    return "\n\n".join(b for b in blocks if b)


def extract_pages(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page."""
    fitted = fit_weights(pages) if weights is None else weights

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(page, fitted) for page in batch.pop("html")]
            yield batch.assign(text=text, n_chars=[len(t) for t in text])

    kind = dict(pages.dtypes)["page_id"]
    return pages.select(F.col("page_id").cast("string").alias("page_id"), "url", "html") \
        .mapInPandas(extract, "page_id string, url string, text string, n_chars bigint") \
        .withColumn("page_id", F.col("page_id").cast(kind))
