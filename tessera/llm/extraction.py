"""Main text of HTML pages by two-pass block rules.

The page is cut into blocks at block-level tags.  A first pass labels the
blocks that are clear: template parts by their enclosing element, link lists
by link density, prose by length and stop-word density.  Short blocks that
stay ambiguous then take the label of the nearest decided neighbour.  A name
such as "has-sidebar" says nothing about an element that holds most of the text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose content is never text.
SILENT = {"script", "style", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "title", "head"}
#: Elements that hold page furniture.
FURNITURE = {"nav", "footer", "aside", "form", "menu", "button", "dialog"}
CONTENT = {"article", "main"}
BLOCKS = {
    "address", "blockquote", "body", "caption", "dd", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "ol", "p", "pre", "section", "table",
    "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
} | FURNITURE | CONTENT
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Words in a class, id or role that name page furniture.
FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|repl(?:y|ies)|share|sharing|"
    r"sidebar|social|sponsor\w*|subscribe|widget|complementary|contentinfo|search)(?:$|[\s_-])",
    re.I,
)
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be been but by for from had has have he her his i in is it its not of on or she that the their "
    "they this to was we were which who will with would you "
    "aber als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nicht sich sie "
    "sind und von war wie wird zu zum zur "
    "au aux avec ce ces dans de des du elle en est et il je la le les leur mais ne nous ou par pas plus pour que qui se "
    "son sur un une vous "
    "al como con del el ella entre era esta este la las lo los más no o para pero por que se sin su sus un una y".split()
)
#: Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")
SENTENCE_END = re.compile("[.!?\u2026](?:\\W|$)|[\u3002\uff01\uff1f\u061f\u06d4\u0964\u104b\u17d4]|[\u0e00-\u0eff] ")
#: Words in the name of an advert inside a line of text.
ADVERT_NAME = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|promo\w*|sponsor\w*)(?:$|[\s_-])", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: A tag or comment.  Quotes only count after an equals sign.
TOKEN = re.compile(
    r"<!--(?:.*?-->|.*)|<(?P<end>/)?(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>|<[!?][^>]*+>",
    re.S,
)
#: The same without quotes, for pages with a quote that never ends.
PLAIN_TOKEN = re.compile(r"<!--(?:.*?-->|.*)|<(?P<end>/)?(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>[^>]*+)>|<[!?][^>]*+>", re.S)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


@dataclass
class Block:
    text: str
    linked: int
    furniture: bool
    content: bool
    core: int  # 2 in an article, 1 in a main element, else 0
    named: int  # number of the innermost enclosing element whose name tells of furniture, or -1
    heading: bool = False


def tokens(page: str) -> Iterator[tuple[str, re.Match | None]]:
    """Pieces of text, each with the tag or comment that follows it (None at the
    end).  The content of ``SILENT`` elements is left out."""
    at, start, pattern = 0, 0, TOKEN
    last = page.rfind(">")
    while 0 <= (open_at := page.find("<", at)) <= last:
        token = pattern.match(page, open_at)
        if token is None and page[open_at + 1 : open_at + 2].isalpha() | (page[open_at + 1 : open_at + 2] == "/"):
            pattern = PLAIN_TOKEN  # no later tag is searched to the end of the page again
            token = pattern.match(page, open_at)
        if token is None:
            at = open_at + 1  # a plain less-than sign
            continue
        yield page[start:open_at], token
        at = start = token.end()
        tag = (token["tag"] or "").lower()
        if tag in SILENT and not token["end"] and not token["attrs"].endswith("/"):
            # scripts may hold signs that look like tags, so only the element's own end counts
            end = re.compile(r"</head[\s/>]|<body[\s>]" if tag == "head" else rf"</{tag}[\s/>]", re.I).search(page, at)
            if not end:
                return
            at = start = end.start()
    if 0 <= (comment := page.find("<!--", max(at, last))):
        page = page[:comment]
    cut = page.rfind("<", start)  # a tag that the page's end cuts off
    whole = cut < 0 or not re.match(r"[a-zA-Z/!]", page[cut + 1 : cut + 2])
    yield page[start:] if whole else page[start:cut], None


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, with white space collapsed."""
    found: list[Block] = []
    stack: list[tuple[str, bool, bool, int, int]] = []  # tag, then as in Block
    opened: Counter = Counter()  # tags on the stack
    parents: list[int] = []  # of each element named like furniture, the next one around it
    parts: list[str] = []
    linked, links = 0, 0
    advert, depth = "", 0  # the element inside a line that holds an advert

    def close() -> None:
        nonlocal linked, depth
        text = " ".join("".join(parts).split())
        if text:
            tag, *state = stack[-1] if stack else ("", False, False, 0, -1)
            found.append(Block(text, linked, *state, tag in HEADINGS))
        parts.clear()
        linked = depth = 0

    for piece, token in tokens(page):
        if piece and not depth:
            piece = html.unescape(piece)
            parts.append(piece)
            if links:
                linked += len(piece.strip())
        tag = (token["tag"] or "").lower() if token else ""
        if not tag:
            continue
        if tag == "br":
            parts.append("\n")
        elif tag in SILENT and not token["end"]:
            if tag in ("head", "title"):
                close()
        elif tag in BLOCKS:
            close()
            links = 0
            if tag in VOID:
                continue
            if token["end"]:
                while opened[tag]:
                    last = stack.pop()[0]
                    opened[last] -= 1
                    if last == tag:
                        break
                continue
            if tag in ("p", "li", "td", "th", "tr", "dd", "dt") and stack and stack[-1][0] == tag:
                opened[stack.pop()[0]] -= 1  # its end tag may be left out
            _, furniture, content, core, named = stack[-1] if stack else ("", False, False, 0, -1)
            names = element_names(token["attrs"])
            outside = tag == "header" and not content
            if tag in CONTENT:
                if not FURNITURE_NAME.search(names):
                    core = max(core, 2 if tag == "article" else 1)
            elif tag not in ("html", "body") and FURNITURE_NAME.search(names):
                parents.append(named)
                named = len(parents) - 1
            stack.append((tag, furniture or tag in FURNITURE or outside, content or tag in CONTENT, core, named))
            opened[tag] += 1
        else:
            if tag == "a":
                links = 0 if token["end"] else 1
            if depth:
                depth += (tag == advert) * (-1 if token["end"] else 1)
            elif not token["end"] and tag not in VOID and ADVERT_NAME.search(element_names(token["attrs"])):
                advert, depth = tag, 1
    close()
    judge_names(found, parents)
    return found


def element_names(attrs: str) -> str:
    """The class, id and role of an element."""
    return " ".join(next(filter(None, m), "") for m in NAMES.findall(attrs)) if "=" in attrs else ""


def judge_names(found: list[Block], parents: list[int]) -> None:
    """Mark blocks in elements named as furniture, unless the element holds more
    than half of the page's article text (or main text, or any text, if there is none)."""
    inside = [b for b in found if not b.furniture]
    core = max((b.core for b in inside), default=0)
    held, total = [0] * len(parents), 0
    for block in inside:
        if block.core == core:
            size = len(block.text) - min(block.linked, len(block.text))
            total += size
            if block.named >= 0:
                held[block.named] += size
    for element in reversed(range(len(parents))):  # an element comes after those around it
        if parents[element] >= 0:
            held[parents[element]] += held[element]
    furniture = [False] * len(parents)
    for element, parent in enumerate(parents):
        furniture[element] = 2 * held[element] <= total or (parent >= 0 and furniture[parent])
    for block in inside:
        block.furniture = block.named >= 0 and furniture[block.named]


def label(block: Block, min_words: int, stop_density: float, link_density: float) -> bool | None:
    """First pass: text (True), furniture (False) or ambiguous (None)."""
    if block.furniture:
        return False
    words = block.text.lower().split()
    if block.linked > link_density * len(block.text):
        # headlines and sentences of an article may be links; link lists are neither
        is_open = block.content and (len(words) >= min_words or block.heading or SENTENCE_END.search(block.text))
        return None if is_open else False
    stops = sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words)
    if len(words) >= min_words and (block.content or stops >= stop_density * len(words)):
        return True
    return None


def long_prose(block: Block, min_words: int, link_density: float) -> bool:
    """Whether a block is text in any language: long, with few links and with
    the end of a sentence.  Two letters of an unspaced script count as a word."""
    size = len(block.text.split()) + len(UNSPACED.findall(block.text)) // 2
    return (
        not block.furniture and size >= min_words and block.linked <= link_density * len(block.text)
        and SENTENCE_END.search(block.text) is not None
    )


def main_text(
    page: str | None, min_words: int = 10, stop_density: float = 0.1, link_density: float = 0.5
) -> str:
    """Article text of a page, one line per block; empty for a null or text-free page.

    Where no neighbour is decided, or the two nearest are equally far and
    differ, a block counts as text if it lies in an article or main element.
    On a page without such elements and without prose in a language of
    ``STOP_WORDS``, long blocks count as text in whatever language they are.
    Time grows with the page's length, also on broken pages; nothing is cut.
    """
    found = blocks(page or "")
    first = [label(b, min_words, stop_density, link_density) for b in found]
    if not any(first) and not any(b.content for b in found):
        first = [long_prose(b, min_words, link_density) or verdict for b, verdict in zip(found, first)]
    decided: list[tuple[float, bool | None]] = []
    for step in (1, -1):  # the nearest decided neighbour on either side
        last, gaps = None, []
        for at in range(len(found))[::step]:
            if first[at] is not None and not found[at].furniture:
                last = at
            gaps.append((abs(at - last), first[last]) if last is not None else (float("inf"), None))
        decided.append(gaps[::step])
    kept = []
    for at, block in enumerate(found):
        verdict = first[at]
        if verdict is None:
            (back, before), (ahead, after) = decided[0][at], decided[1][at]
            verdict = before if back < ahead else after
            if verdict is None or (back == ahead and before != after):
                verdict = block.content
        if verdict:
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(page: Column) -> Column:
    """Main text of the html in ``page``; never null."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p) for p in pages], dtype=object)

    return extract.asNondeterministic()(page)
