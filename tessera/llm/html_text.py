"""Extract the main text of web pages by classifying their text blocks twice.

A page is read as a series of blocks, each with its words, link words and the kind of region it lies
in. The first pass decides blocks by region, link density, length and stop-word density. Short blocks
that this leaves open then take the label of the nearest decided blocks of their region.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """the of and to in a is that it for on with as was be by at this are from or an which not but have
    der die das und in zu den von mit ist im für nicht ein eine als auch auf dem des sich dass es
    de la le les et des en un une du que est pour dans qui sur pas au par avec ce il
    el los las y una del se con por su al lo como más para es no""".split()
)
#: Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|svg|math|iframe|object|textarea|select|button|head|title"
#: Elements that hold menus, notices and other furniture.
FURNITURE = frozenset("nav aside footer header form menu dialog figure".split())
#: Elements that hold the main text.
MAIN = frozenset("article main".split())
#: Elements that start or end a block of text.
BLOCKS = frozenset(
    """address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
#: Elements that never have content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id and role attributes that mark furniture wherever they stand.
ALWAYS = r"ads?|advert\w*|breadcrumbs?|comments?|consent|cookies?|disqus|newsletter|popup|promo\w*|share|sharing|sidebar|social|sponsor\w*|subscribe"
#: Words that mark furniture outside the main text; within it only as a whole name, since parts of an article bear them too.
OUTSIDE = "banner|footer|header|masthead|menu|modal|nav|navbar|navigation|notice|related|toolbar|widget|contentinfo|complementary|search"
MARKED = re.compile(rf"(?:^|[\s_-])(?:{ALWAYS}|{OUTSIDE})(?:$|[\s_-])", re.I)
MARKED_INSIDE = re.compile(rf"(?:^|[\s_-])(?:{ALWAYS})(?:$|[\s_-])|(?:^|\s)(?!header)(?:{OUTSIDE})(?:$|\s)", re.I)
ATTRIBUTES = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
PARTS = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>
    |<(?P<hidden>{HIDDEN})(?=[\s/>])(?:"[^"]*"|'[^']*'|[^"'>])*>.*?(?:</(?P=hidden)\s*>|(?=<body[\s>])|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^"'>])*)>|[^<]+|<""",
    re.I | re.S | re.X,
)


def _is_furniture(tag: str, rest: str, inside_main: bool) -> bool:
    if tag in FURNITURE and not (inside_main and tag in ("header", "figure")):
        return True
    for name, value in ATTRIBUTES.findall(rest) if rest else ():
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return True
        marked = MARKED_INSIDE if inside_main else MARKED
        if name in ("class", "id", "role") and tag not in ("html", "body", "article", "main") and marked.search(value):
            return True
    return False


def text_blocks(page: str) -> list[tuple[str, float, int, bool]]:
    """The page's blocks in order: text, share of letters in links, region number and kind.

    The kind is None for furniture, True inside a main element and False elsewhere. Blocks between the
    same main or furniture elements share a region.
    """
    blocks, text, linked, link = [], [], 0, 0
    stack: list[tuple[str, bool | None, int]] = [("", False, 0)]
    regions = 0

    def finish() -> None:
        nonlocal linked
        if text:
            content = " ".join(html.unescape("".join(text)).split())
            if content:
                blocks.append((content, linked / max(1, sum(map(len, text))), stack[-1][2], stack[-1][1]))
            text.clear()
        linked = 0

    for part in PARTS.finditer(page):
        tag = part["tag"]
        if tag is None:
            piece = part.group()
            if piece[0] != "<" or piece == "<":
                text.append(piece)
                linked += len(piece) if link else 0
            continue
        tag = tag.lower()
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            link = 0 if part["close"] else 1
        if tag in BLOCKS:
            finish()
        if tag in EMPTY:
            continue
        if part["close"]:
            names = [name for name, _, _ in stack]
            if tag in names[1:]:
                finish()
                del stack[len(names) - 1 - names[::-1].index(tag) :]
        else:
            if tag in ("p", "li") and stack[-1][0] == tag:
                stack.pop()
            kind = stack[-1][1]
            now = None if kind is None or _is_furniture(tag, part["rest"], kind) else kind or tag in MAIN
            if now is not kind:
                finish()
                regions += 1
                stack.append((tag, now, regions))
            elif tag in BLOCKS and tag not in ("p", "li") or kind is None and tag == stack[-1][0]:
                stack.append((tag, now, stack[-1][2]))
    finish()
    return blocks


def _size(text: str) -> int:
    """Length in words; scripts without blanks between words count twelve characters as one."""
    return max(len(text.split()), len(text) // 12)


def _density(text: str) -> float:
    words = text.lower().split()
    return sum(w in STOP_WORDS for w in words) / max(1, len(words))


def _decide(text: str, links: float, kind: bool | None, dense: bool) -> bool | None:
    """First pass: True for main text, False for furniture, None for a short block that stays open."""
    if kind is None:
        return False
    if kind:
        return True if _size(text) >= 5 and links <= 0.5 else None
    if links > 0.5:
        return False
    if _size(text) < 10:
        return None
    return "©" not in text and (not dense or _density(text) >= 0.08)


def main_text(page: str | None) -> str:
    """The main text of one page, its blocks joined by spaces; empty for null or a page without any.

    Stop words count only on pages whose unlinked text as a whole has them; in other languages length and links decide.
    """
    blocks = text_blocks(page or "")
    dense = _density(" ".join(text for text, links, _, kind in blocks if links <= 0.5 and kind is not None)) >= 0.08
    labels = [_decide(text, links, kind, dense) for text, links, _, kind in blocks]
    near: list[list[tuple[int, bool]]] = [[] for _ in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[int, tuple[int, bool]] = {}
        for i in order:
            region = blocks[i][2]
            if labels[i] is not None:
                last[region] = (i, labels[i])
            elif region in last:
                near[i].append((abs(i - last[region][0]), not last[region][1]))
    kept = [text for (text, _, _, kind), label, around in zip(blocks, labels, near) if (label if label is not None else not min(around)[1] if around else kind)]
    return " ".join(kept)


def extract_text(pages: DataFrame, source: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of column ``source`` in column ``text``, replacing one of that name.

    Null, empty and text-free pages give an empty text. Rows, ids and other columns stay as they are.
    """

    @F.pandas_udf("string")
    def extracted(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return pages.withColumn(text, extracted(F.col(source)))
