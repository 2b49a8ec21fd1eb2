"""Main text of web pages, by maximum-scoring subsequence.

A page is a row of words and tags.  Words score positive and tags negative,
and one linear scan finds the contiguous stretch with the highest sum: the
article.  Weights come from pages that mark their article themselves: they
tell how much more often a word or tag of each kind stands inside it.  Parts
that are not content (menus, forms, adverts) neither extend nor break a
stretch and are left out of its text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, elements whose content is not markup, and tags.  A head is not
#: skipped as a whole, since its end tag may be left out; it has no other text.
#: Quotes count in attribute values only.  What is never closed goes on to the
#: end of the page, as in browsers, so that no place is read twice.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

MARKED = {"article", "main"}
ASIDE_TAGS = {"nav", "footer", "aside", "form", "button", "dialog", "menu"}
#: Words in a class, id or role that name parts beside the content.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form login menu"
    " modal nav navbar navigation newsletter notice popup promo related respond share sharing sidebar signup social sponsored subscribe widget".split()
)
#: Words that may stand beside them, as in ``site-footer`` and ``comment-list``.
#: Any other word makes it another name, such as ``market-share``,
#: ``no-sidebar`` and ``with-comments``.
PART_WORDS = frozenset(
    "area articles bar block bottom box buttons container content global group header inner item items left links list main message page"
    " panel posts primary right secondary section site slot small thread top unit wrap wrapper".split()
)
#: Parts whose articles are not the page's own, by tag or name.
FOREIGN = frozenset("nav footer aside dialog menu comment comments disqus respond navbar navigation related".split())
BLOCKS = frozenset(
    "address article aside blockquote body br button dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header"
    " hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())

WORD, OTHER_TAG = "word", "other"
KINDS = BLOCKS | VOID | INLINE | {WORD, "html", "head", "body"}
#: Pages whose tokens are counted for the weights, at most.
SAMPLE_PAGES = 20_000
#: Weights of a corpus without marked pages, and of tags that it lacks.
DEFAULTS = {WORD: 1.0} | dict.fromkeys("p br b i em strong a span h1 h2 h3 h4 li ul ol div blockquote pre section img code".split(), -0.3)
RARE_TAG = -1.0
#: Score of a word outside the article that the page marks.
OUTSIDE_WORD = -3.0


def _part_names(attributes: str) -> set[str]:
    """The ``ASIDE_NAMES`` that a tag's classes, ids and roles stand for."""
    found: set[str] = set()
    for groups in _NAMES.findall(attributes):
        for name in "".join(groups).lower().split():
            words = {w for w in re.split("[_-]+", name) if w and not w.isdigit()}
            if words <= ASIDE_NAMES | PART_WORDS:
                found |= words & ASIDE_NAMES
    return found


def tokens(page: str | None) -> Iterator[tuple[str, str, bool, bool]]:
    """(kind, text, aside, marked) in page order: a piece of text has kind
    ``word``; a tag has its name and no text.  ``aside`` tells that it stands
    in a part beside the content, ``marked`` that it stands in a marked article."""
    page = page or ""
    opened: list[tuple[str, bool, bool, bool]] = []
    n_open: Counter[str] = Counter()
    aside = marked = foreign = False
    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            yield WORD, page[at : m.start()], aside, marked
        at = m.end()
        closing, name = m[2], (m[3] or "").lower()
        if not name:
            continue
        if closing:
            if n_open[name]:
                last = ""
                while last != name:
                    last = opened.pop()[0]
                    n_open[last] -= 1
                aside, marked, foreign = opened[-1][1:] if opened else (False, False, False)
        elif name not in VOID and not m[4].endswith("/"):
            # Inside a line, a class tells of looks, such as a comment in code.
            names = _part_names(m[4]) if m[4] and name not in INLINE else frozenset()
            beside = name in ASIDE_TAGS or (name == "header" and not marked) or bool(names)
            if name in ("body", "html", *MARKED):
                beside = False
            if name in BLOCKS or beside:
                if name in ("p", "li") and opened and opened[-1][0] == name:
                    opened.pop()
                    n_open[name] -= 1
                    aside, marked, foreign = opened[-1][1:] if opened else (False, False, False)
                # An article is content, whatever its wrapper is called.
                own = name in MARKED and not marked and not foreign
                aside, marked = (aside and not own) or beside, marked or name in MARKED
                foreign = foreign or (beside and not FOREIGN.isdisjoint({name, *names}))
                opened.append((name, aside, marked, foreign))
                n_open[name] += 1
        yield name, "", aside, marked
    if at < len(page):
        yield WORD, page[at:], aside, marked


def learn_weights(pages: DataFrame, html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """Score of a word and of each tag, from pages that mark their article.

    The weight is the log of how much more frequent the kind is inside than
    outside, parts beside the content left out, as they do not score either.
    Words keep a positive weight and tags a negative one.  Tags that are not
    HTML's count as one kind.  Beyond ``sample_pages`` marked pages, about that
    many are taken by a hash of their text, the same ones in every run.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, bool], int] = {}
        for batch in batches:
            for page in batch.column(0):
                for kind, text, aside, marked in tokens(page.as_py()):
                    if aside:
                        continue
                    key = (kind if kind in KINDS else OTHER_TAG, marked)
                    counts[key] = counts.get(key, 0) + (len(text.split()) if kind == WORD else 1)
        kinds, inside = [k for k, _ in counts], [i for _, i in counts]
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(inside, pa.bool_()), pa.array(counts.values(), pa.int64())], ["kind", "inside", "n"])

    marked = pages.where(F.col(html_col).rlike("(?i)<(article|main)[\\s>]")).select(html_col)
    n_marked = marked.count()
    if n_marked > sample_pages:
        marked = marked.where(F.pmod(F.xxhash64(html_col), F.lit(n_marked)) < sample_pages)
    counted = marked.mapInArrow(run, "kind string, inside boolean, n long").groupBy("kind").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("outside")
    )
    rows = counted.collect()  # a row per kind
    if not rows:
        return dict(DEFAULTS)
    total_in, total_out = sum(r.inside for r in rows) + 1, sum(r.outside for r in rows) + 1
    weights = {r.kind: log((r.inside + 1) / total_in) - log((r.outside + 1) / total_out) for r in rows}
    return DEFAULTS | {k: max(0.2, w) if k == WORD else min(-0.01, w) for k, w in weights.items()}


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text of the page's best stretch: one line per block, white space
    within a block as one space."""
    row = list(tokens(page))
    # A marked article outweighs any text around it.
    has_marked = any(marked and not aside and text.strip() for _, text, aside, marked in row)
    best, best_span, score, begin = 0.0, (0, 0), 0.0, 0
    for i, (kind, text, aside, marked) in enumerate(row):
        if score <= 0:
            score, begin = 0.0, i
        if kind == WORD:
            n = len(text.split())
            score += n * (0 if aside else OUTSIDE_WORD if has_marked and not marked else weights[WORD])
        elif not aside and not marked:
            score += weights.get(kind if kind in KINDS else OTHER_TAG, RARE_TAG)
        if score > best:
            best, best_span = score, (begin, i + 1)
    blocks, block = [], []
    for kind, text, aside, _ in row[slice(*best_span)]:
        if kind == WORD:
            if not aside:
                block.append(text)
        elif kind in BLOCKS:
            blocks.append(block)
            block = []
    lines = (" ".join(html.unescape("".join(b)).split()) for b in [*blocks, block])
    return "\n".join(x for x in lines if x)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the column ``text``, replacing any of that name.

    Null or empty pages, and pages without words, give an empty text.
    """
    weights = learn_weights(pages, html_col)
    text = F.udf(lambda page: main_text(page, weights), "string", useArrow=True)
    return pages.withColumn("text", text(html_col))
