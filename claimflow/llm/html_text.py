"""The main text of web pages as the maximum-scoring run of page tokens.

A page is a sequence of words and tags.  Words score 1, tags score what
labelled pages teach: a tag that stands outside the article costs more than
the words it could bring.  One linear scan finds the run with the highest
sum.  Pages that mark their article themselves are the labelled ones; their
marks also tell which of their own words score.
"""

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE_PAGES = 2000
WORD_SCORE = 1.0
UNKNOWN_TAG = -1.0
TAG_SCALE = 10.0
# Elements nested deeper than this are not followed one by one.
MAX_DEPTH = 512

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title|textarea|select|svg)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*>""",
    re.S | re.I,
)
# Elements inside a line of text; all others begin a new block.
_INLINE = set("a abbr b bdi bdo big br cite code data dfn em font i img kbd mark q s samp small span strong sub sup time tt u var wbr".split())
# Elements, and names in class, id or role, that never hold the article's own text.  In a name of several
# parts, such as comment-list or site-footer, the first or last one tells, unless the name only speaks of them.
_ASIDE = set("nav aside footer form button dialog menu iframe".split())
_ASIDE_NAME = re.compile(
    r"ads?|advert\w*|banner|comments?|cookies?|consent|footer|menu|nav|navbar|navigation|newsletter|notice|promo|promos|promoted"
    r"|promotions?|related|share|sidebar|social|sponsor\w*",
    re.I,
)
_SPEAKS_OF = set("no not without with has hide category tag topic".split())
_ATTRIBUTE = re.compile(r"""([^\s"'=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")
_EMPTY_TAG = re.compile(r"""(?:^|["'\s]|(?:^|\s)[^\s"'=]+)/\Z""")

# Elements without an end tag.
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Start tags that end an open paragraph.
_ENDS_PARAGRAPH = _HEADINGS | set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form header "
    "hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
# Start tags that end an open element of the same group.
_GROUPS = [{"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"tbody", "thead", "tfoot"}]
_ENDS_LIKE = {name: group for group in _GROUPS for name in group}
# Open elements that keep what surrounds them from being ended by a tag inside.
_BOUNDS = set("table td th caption object button".split())
_OWN_BOUNDS = {"li": _BOUNDS | {"ul", "ol", "menu"}, "dt": _BOUNDS | {"dl"}, "dd": _BOUNDS | {"dl"}} | dict.fromkeys(
    "table caption td th tr tbody thead tfoot".split(), {"table"}
)


def page_tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """Texts ``("", "", text)`` and tags ``(mark and name, name, attributes)`` in page order."""
    at = 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            yield "", "", page[at : m.start()]
        at = m.end()
        if m[3]:
            name = m[3].lower()
            yield m[2] + name, name, m[4]
    if at < len(page):
        yield "", "", page[at:]


def _kinds(tokens: list[tuple[str, str, str]]) -> list[str]:
    """Each tag with the block it stands in, so a link in a menu differs from one in a paragraph."""
    out, block = [], ""
    for mark, name, _ in tokens:
        out.append(f"{block} {mark}" if name in _INLINE else mark)
        if name and name not in _INLINE:
            block = mark
    return out


def _names_aside(name: str) -> bool:
    parts = re.split("[-_]+", name.strip("-_"))
    return parts[0].lower() not in _SPEAKS_OF and any(map(_ASIDE_NAME.fullmatch, (parts[0], parts[-1])))


def _is_aside(name: str, attributes: str) -> bool:
    return name in _ASIDE or any(
        key.lower() in ("class", "id", "role") and any(map(_names_aside, value.strip("\"'").split()))
        for key, value in _ATTRIBUTE.findall(attributes)
    )


def _end(elements: list[tuple[str, int, int, bool]], names: set[str], bounds: set[str], inline: bool = False) -> None:
    """End the innermost open element of these names, with all that is open in it, if no bound stands between."""
    for at in range(len(elements) - 1, -1, -1):
        name, _, _, article = elements[at]
        if name in names:
            del elements[at:]
            return
        if name in bounds or (inline and name not in _INLINE) or (article and not names & {"article", "main"}):
            return


def _places(tokens: list[tuple[str, str, str]]) -> list[tuple[int, int]]:
    """For each token, which tags opened the outermost marked article and the innermost aside around it; -1 for none.

    Tags that HTML lets authors leave out are supplied.  Only its own end tag
    or that of an article around it ends a marked article, so a stray end tag
    costs no text.  An article inside an aside is marked only if no other is.
    """
    out, elements, hidden, shown = [], [], set(), False
    for i, (mark, name, attributes) in enumerate(tokens):
        if mark.startswith("/"):
            names = _HEADINGS if name in _HEADINGS else {name}
            _end(elements, names, set() if name in ("article", "main") else _OWN_BOUNDS.get(name, _BOUNDS), name in _INLINE)
        elif name:
            if name in _ENDS_LIKE:
                _end(elements, _ENDS_LIKE[name], _OWN_BOUNDS[name])
            if name in _ENDS_PARAGRAPH:
                _end(elements, {"p"}, _BOUNDS)
            if name not in _VOID and name not in ("html", "body") and not _EMPTY_TAG.search(attributes):
                _, article, aside, _ = elements[-1] if elements else ("", -1, -1, False)
                opens_aside = _is_aside(name, attributes)
                marked = name in ("article", "main") and not opens_aside and (article < 0 or aside < article)
                inside = aside >= 0 and tokens[aside][1] != "form"
                if marked and article < 0:
                    article = i
                    shown = shown or not inside
                    if inside:
                        hidden.add(i)
                if len(elements) < MAX_DEPTH or marked or (opens_aside and aside <= article):
                    elements.append((name, article, i if opens_aside else aside, marked and not inside))
        out.append(elements[-1][1:3] if elements else (-1, -1))
    return [(-1 if article in hidden else article, aside) for article, aside in out] if shown else out


def _tag_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each kind of tag stands inside and outside a marked article."""
    for batch in batches:
        rows = []
        for page in batch["html"].to_pylist():
            tokens = list(page_tokens(page))
            for (_, name, _), kind, (article, _) in zip(tokens, _kinds(tokens), _places(tokens), strict=True):
                if name and name not in ("article", "main"):
                    rows.append((kind, int(article >= 0), int(article < 0)))
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        kinds = [pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["kind", "inside", "outside"]
        )


def learn_tag_scores(pages: DataFrame, body: str = "html", sample_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """Score of each kind of tag, from about ``sample_pages`` pages that mark their article.

    Only tags seen at least five times in these pages count, so the result is bounded by the sample.
    """
    marked = pages.where(F.col(body).rlike("(?i)<(article|main)[ >]")).select(F.col(body).alias("html"))
    share = min(1.0, sample_pages / max(1, marked.count()))
    some = marked.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(1_000_000 * share) + 1)
    counts = (
        some.mapInArrow(_tag_counts, "kind string, inside long, outside long")
        .groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
        .where("inside + outside >= 5").collect()
    )
    return {r["kind"]: min(-0.1, TAG_SCALE * float(np.log((r["inside"] + 0.5) / (r["outside"] + 0.5)))) for r in counts}


def _token_scores(
    tokens: list[tuple[str, str, str]], places: list[tuple[int, int]], marked: bool, scores: dict[str, float]
) -> Iterator[float]:
    """What each token adds to a run.

    Words of asides count nothing, nor do words outside the article where a
    page marks it.  Such a page's tags cost nothing either: the marks tell
    better than the tags where the article is.
    """
    for (_, name, text), kind, (article, aside) in zip(tokens, _kinds(tokens), places, strict=True):
        if name:
            yield 0.0 if marked or name in ("article", "main") else scores.get(kind, UNKNOWN_TAG)
        elif marked:
            yield WORD_SCORE * len(text.split()) if article >= 0 and aside <= article else 0.0
        else:
            # Some pages stand in one form as a whole.
            yield WORD_SCORE * len(text.split()) if aside < 0 or tokens[aside][1] == "form" else 0.0


def _best_run(scores: Iterator[float]) -> tuple[int, int]:
    """Start and end of the run of tokens with the highest sum."""
    best, low, high, total, start = 0.0, 0, 0, 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, low, high = total, start, i + 1
    return low, high


def main_text(page: str | None, scores: dict[str, float]) -> str:
    """The article's blocks, joined by line breaks; empty if there is none.

    Where a page marks its article, all marked parts are the article.
    """
    tokens = list(page_tokens(page or ""))
    places = _places(tokens)
    marked = any(article >= 0 for article, _ in places)
    low, high = _best_run(_token_scores(tokens, places, marked, scores))
    blocks, block = [], []
    for (_, name, text), (article, aside) in zip(tokens[low:high], places[low:high], strict=True):
        # An aside counts if it opened within the article.
        left_out = (article < 0 or aside > article) if marked else aside >= low
        if not left_out and not name:
            block.append(text)
        elif not left_out and name == "br":
            block.append(" ")
        elif left_out or name not in _INLINE:
            blocks.append("".join(block))
            block = []
    blocks.append("".join(block))
    clean = (" ".join(html.unescape(b).split()) for b in blocks)
    return "\n".join(b for b in clean if b)


def main_text_column(body: Column, scores: dict[str, float]) -> Column:
    """The main text of a column of pages; empty for NULL."""

    @F.arrow_udf(T.StringType())
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), scores) for p in pages], pa.string())

    return extract.asNondeterministic()(body)


def extract_main_text(pages: DataFrame, body: str = "html") -> DataFrame:
    """All columns of ``pages`` but the page itself, plus its main ``text``."""
    scores = learn_tag_scores(pages, body)
    kept = [f"`{c}`" for c in pages.columns if c not in (body, "text")]
    return pages.select(*kept, main_text_column(F.col(body), scores).alias("text"))
