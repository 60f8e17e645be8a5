"""The main text of a web page, by two passes of rules over its text blocks.

The first pass decides what it can. Blocks inside navigation, adverts, forms, comments and the like
are boilerplate, and so are blocks made of links. Long blocks with enough stop words are content.
The second pass labels the blocks left open like their nearest decided neighbours. If an article or main
element holds the page's prose, only neighbours inside it count, and blocks outside it are boilerplate.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.llm.texts import table

#: A comment, declaration or tag. An attribute value may hold ">", but not "<", so that a lost quote ends early.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"'<]++|"[^"<]*+"|'[^'<]*+'|["'])*+)>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

#: Elements whose content is no text of the page.
SKIPPED = {"script", "style", "template", "noscript", "svg", "math", "iframe", "object", "textarea", "canvas", "audio", "video", "head", "title"}
#: Elements that frame a page; a header inside an article belongs to it.
FRAMES = {"nav", "footer", "aside", "button", "select", "dialog", "menu"}
#: Elements that frame their content too, unless it is the page's main text: some pages are one large form.
FORMS = {"form", "fieldset", "label"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "menu", "nav",
    "ol", "option", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "menu", "menubar", "toolbar"}
#: Elements nested deeper than this keep the state of the last one, as in browsers, so that broken pages take linear time.
DEEPEST = 512
#: Words in class names and ids that mark boilerplate.
HINTS = {
    "ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager",
    "pagination", "popup", "promo", "promotion", "related", "replies", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "tags", "toolbar", "topbar", "widget",
}
#: Those of them that mark readers' comments, which may hold articles and more prose than the main text.
COMMENT_HINTS = {"comment", "comments", "disqus", "replies", "respond"}
#: Frequent words of English, French, German and Spanish; running text is full of them.
STOP_WORDS = set(
    "the of and to in is that it for was on are with as be at this have from or by an a not but they he she we you "
    "de la le les des et en un une du que qui est pour dans pas au sur avec par il elle ce se ne plus "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat "
    "el y los del las por con no su para al lo como más pero sus o este sí porque".split()
)
#: A block with this share of its characters in links is a menu; one with so many words, of which so many are stop words, is prose.
LINK_SHARE, PROSE_WORDS, STOP_SHARE = 0.5, 15, 0.15


@dataclass
class Hinted:
    """An element that looks like boilerplate, within another such element or none.

    It is a form, hidden (a script may reveal it) or has a hint word in its class or id.
    """

    parent: Hinted | None
    comments: bool
    holds_main: bool = False  # the main element, or an article that is no comment
    prose: int = 0
    framed: bool = False


@dataclass
class Block:
    """A run of text between block-level tags."""

    framed: bool
    hinted: Hinted | None
    scope: str  # "article", "main" or "" for the rest of the page
    heading: bool
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    content: bool | None = None


@dataclass
class Element:
    tag: str
    framed: bool = False
    scope: str = ""
    linked: bool = False
    hinted: Hinted | None = None


def opened(tag: str, attributes: str, parent: Element) -> Element:
    """An element with what it takes over from its parent and what its own tag and attributes say."""
    framed = parent.framed or tag in FRAMES or (tag == "header" and not parent.scope)
    scope = "article" if tag == "article" else parent.scope or ("main" if tag == "main" else "")
    hints, veiled = set(), tag in FORMS
    if attributes and tag not in ("html", "body"):
        for name, *values in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values).lower()
            if name in ("class", "id"):
                hints |= HINTS.intersection(re.split(r"[^a-z]+", value))
            elif name == "role":
                framed |= value in ROLES
                veiled |= value == "form"
                scope = scope or {"main": "main", "article": "article"}.get(value, "")
            else:
                veiled |= (name == "hidden" and value != "false") or value == "true" or re.search(r"display\s*:\s*none", value) is not None
    around = parent.hinted
    hinted = Hinted(around, bool(hints & COMMENT_HINTS) or (around is not None and around.comments)) if hints or veiled else around
    if hinted and not framed and (tag == "main" or (tag == "article" and not hinted.comments)):
        hinted.holds_main = True
    return Element(tag, framed, scope, parent.linked or tag == "a", hinted)


def blocks_of(page: str) -> tuple[list[Block], list[Hinted]]:
    """The text blocks of a page and its hinted elements, in order. Missing end tags are borne: an ending element ends all inside it."""
    stack, blocks, hinted, at = [Element("")], [], [], 0
    current: Block | None = None

    def add(text: str) -> None:
        nonlocal current
        top = stack[-1]
        if current is None:
            if not text.strip():
                return
            current = Block(top.framed, top.hinted, top.scope, any(re.fullmatch("h[1-6]", e.tag) for e in stack[-3:]))
            blocks.append(current)
        current.pieces.append(text)
        current.linked += len(text.strip()) if top.linked else 0

    while found := MARKUP.search(page, at):
        add(page[at : found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            current = None
        elif tag == "br":
            add(" ")
        if found[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
        elif tag in SKIPPED and not found[3].endswith("/"):
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else at if tag in ("head", "title") else len(page)
        elif tag not in VOID:
            if tag in BLOCKS:  # a paragraph ends where the next block begins, a list item at the next
                open_p = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag in BLOCKS), 0)
                if open_p and (stack[open_p].tag == "p" or stack[open_p].tag == tag in ("li", "dt", "dd", "tr", "td", "th", "option")):
                    del stack[open_p:]
            if len(stack) < DEEPEST:
                stack.append(opened(tag, found[3], stack[-1]))
                if stack[-1].hinted is not stack[-2].hinted:
                    hinted.append(stack[-1].hinted)
    add(page[at:])
    return blocks, hinted


def is_menu(block: Block) -> bool:
    return block.linked > LINK_SHARE * len(block.text)


def is_prose(block: Block) -> bool:
    words = block.text.split()
    return not is_menu(block) and len(words) >= PROSE_WORDS and sum(w.strip(".,;:!?").lower() in STOP_WORDS for w in words) >= STOP_SHARE * len(words)


def apply_hints(blocks: list[Block], hinted: list[Hinted]) -> None:
    """Frames the blocks in hinted elements, except in those that wrap the main text.

    Such a wrapper holds the main element, an article or most of the page's prose. Comments can be
    longer than the main text, so they count only if no other prose is left.
    """
    if not hinted:
        return
    prose = [b for b in blocks if not b.framed and is_prose(b)]
    for b in prose:
        if b.hinted:
            b.hinted.prose += len(b.text)
    for h in reversed(hinted):  # inner elements come after outer ones
        if h.parent:
            h.parent.holds_main |= h.holds_main
            h.parent.prose += h.prose if h.comments == h.parent.comments else 0
    in_comments = lambda b: b.hinted is not None and b.hinted.comments
    for comments in (False, True):
        total = sum(len(b.text) for b in prose if in_comments(b) == comments)
        found = comments and any(not in_comments(b) and not (b.hinted and b.hinted.framed) for b in prose)
        for h in hinted:
            if h.comments == comments:
                wrapper = h.holds_main or (2 * h.prose > total and not found)
                h.framed = not wrapper or (h.parent is not None and h.parent.comments == comments and h.parent.framed)
                outer = h.parent
                while comments and not h.framed and outer and outer.framed:
                    outer.framed, outer = False, outer.parent
    for b in blocks:
        b.framed |= b.hinted is not None and b.hinted.framed


def decide(block: Block) -> bool | None:
    """First pass: True for content, False for boilerplate, None for a block that the rules leave open."""
    if block.framed or (is_menu(block) and not block.heading):
        return False
    return True if is_prose(block) else None


def main_scope(blocks: list[Block], first: list[bool | None]) -> set[str]:
    """The scopes that hold at least half of the page's prose, the narrowest first; empty if none does.

    An article may be a mere teaser beside the main text, and then tells nothing about other blocks.
    """
    prose = sum(len(b.text) for b, label in zip(blocks, first, strict=True) if label)
    for scopes in ({"article"}, {"article", "main"}):
        inside = [(b, label) for b, label in zip(blocks, first, strict=True) if b.scope in scopes and not b.framed]
        if inside and 2 * sum(len(b.text) for b, label in inside if label) >= prose:
            return scopes
    return set()


def main_text(page: str | None) -> str:
    """The content blocks of a page with character references decoded, an empty line between two blocks."""
    blocks, hinted = blocks_of(page or "")
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.pieces)).split())
    blocks = [b for b in blocks if b.text]
    apply_hints(blocks, hinted)
    first = [decide(b) for b in blocks]
    scopes = main_scope(blocks, first)
    if scopes:
        first = [False if label is None and b.scope not in scopes else label for b, label in zip(blocks, first, strict=True)]
    telling = [i for i, label in enumerate(first) if label is not None and not blocks[i].framed and (not scopes or blocks[i].scope in scopes)]
    decided = telling or [i for i, label in enumerate(first) if label]
    after = 0
    for i, block in enumerate(blocks):
        while after < len(decided) and decided[after] < i:
            after += 1
        if first[i] is not None:
            block.content = first[i]
            continue
        near = decided[max(after - 1, 0) : after + 1]
        # the nearer neighbour decides, of two as near a content block, and where there is none the block itself
        block.content = first[min(near, key=lambda j: (abs(j - i), not first[j]))] if near else block.linked <= LINK_SHARE * len(block.text)
    return "\n\n".join(b.text for b in blocks if b.content)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every page (NULL html: empty text). Repeated rows each give a row."""

    @F.arrow_udf("string")
    def text(sources: pa.Array) -> pa.Array:
        return pa.array([main_text(s) for s in sources.to_pylist()], pa.string())

    return pages.select("page_id", "url", text("html").alias("text"))


def run_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_text(table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
