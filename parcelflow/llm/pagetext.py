"""Visible text of web pages, laid out as a reader sees it.

Tags build a stack of open elements with the end tags that HTML implies;
elements that a browser does not show are left out with all they hold. Blocks
stand on lines of their own, list items keep their marks and indents, and the
cells of a table stand in columns.
"""

import re
from html import escape, unescape
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_ATTRIBUTE = re.compile(r"""([^\s"'=/>]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++))?""")
_BLANKS = re.compile(r"[ \t\r\n\f]+")
_UNSEEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
_SEEN_STYLE = re.compile(r"\b(display|visibility)\s*:", re.I)
_COMMENT = re.compile(r"/\*[^*]*+(?:\*(?!/)[^*]*+)*+(?:\*/|$)")
_BRACES = re.compile("[{}]|[^{}]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head title template noscript object iframe audio video canvas datalist".split())
RAW_TEXT = frozenset(["script", "style", "textarea", "xmp", "noembed", "noframes"])
SHOWN_RAW = frozenset(["textarea", "xmp"])
# In drawings and formulas: what is not shown, what holds text, and the HTML tags that end them.
FOREIGN = frozenset(["svg", "math"])
FOREIGN_UNSEEN = frozenset("defs desc metadata symbol clippath mask pattern annotation annotation-xml".split())
FOREIGN_TEXT = frozenset("text foreignobject desc title mi mo mn ms mtext annotation-xml".split())
FOREIGN_ENDS = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre "
    "ruby s small span strong strike sub sup table tt u ul var".split()
)
# Blocks with an empty line around them, and blocks that only begin a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl menu pre xmp blockquote table figure fieldset hr".split())
PLAIN_BLOCKS = frozenset(
    "html body div section article header footer nav main aside address form details summary figcaption legend center dt dd caption".split()
)
# These begin a new line too, but end no paragraph; "text" does so in drawings only.
LINES = frozenset(["option", "optgroup", "textarea", "text"])
PREFORMATTED = frozenset(["pre", "xmp", "textarea"])
LISTS = frozenset(["ul", "ol", "menu"])
ROWS, CELLS = frozenset(["tr"]), frozenset(["td", "th"])
GROUPS = frozenset(["thead", "tbody", "tfoot"])
# Opening the key closes the nearest of the first set, unless one of the second set is nearer.
IMPLIED_ENDS = (
    {t: ({"p"}, CELLS | {"table", "button", "li"}) for t in SPACED | PLAIN_BLOCKS - {"html", "body", "caption"}}
    | {"li": ({"li"}, LISTS)}
    | {"option": ({"option"}, {"select", "optgroup"}), "optgroup": ({"optgroup", "option"}, {"select"})}
    | {t: ({"dt", "dd"}, {"dl"}) for t in ("dt", "dd")}
    | {t: (CELLS, {"tr", "table"}) for t in CELLS}
    | {"tr": (ROWS, {"table"})}
    | {t: (GROUPS, {"table"}) for t in GROUPS}
)
COLUMN_CHARS = 40
LINE, SPACE_LINE = 1, 2


class _Box:
    """What an element gathers that is laid out as a whole: a page, list item, cell, table or unseen element."""

    def __init__(self, tag: str):
        self.tag, self.parts, self.rows, self.items, self.spans = tag, [], [], 0, (1, 1)

    def text(self) -> str:
        """Inline text with single spaces, and the line breaks asked for between it."""
        out: list[str] = []
        inline: list[str] = []
        gap = 0

        def put(text: str) -> None:
            nonlocal gap
            if text:
                out.extend(["\n" * gap] * bool(out) + [text])
                gap = 0

        for part in [*self.parts, LINE]:
            if isinstance(part, str):
                inline.append(part)
                continue
            put(_BLANKS.sub(" ", "".join(inline)).strip(" "))
            inline.clear()
            if isinstance(part, int):
                gap = max(gap, part)
            else:
                gap = max(gap, LINE)
                put(part[0])
                gap = LINE
        return "".join(out)


def _number(text: str, most: int) -> int:
    """A cell's span in columns or rows; 1 if it is no number."""
    return min(int(text), most) if text.isascii() and text.isdigit() and len(text) < 6 else 1


def _grid(rows: list[list[tuple[str, int]]]) -> list[list[str]]:
    """The rows' cells (text, rows that it spans) in their columns; below a spanning cell the column is empty."""
    out = []
    taken: dict[int, int] = {}
    for k, row in enumerate(rows):
        cells: list[str] = []
        for text, span in row:
            while taken.get(len(cells), 0) > k:
                cells.append("")
            if span > 1:
                taken[len(cells)] = k + span
            cells.append(text)
        out.append(cells)
    return out


def _table(rows: list[list[tuple[str, int]]]) -> str:
    """Cells in columns as wide as their widest line; longer ones than ``COLUMN_CHARS`` reach over."""
    # A row is as high as the lines of its highest cell.
    lines = [line for row in _grid(rows) for line in zip_longest(*(cell.split("\n") for cell in row), fillvalue="")]
    widths: list[int] = []
    for line in lines:
        widths += [0] * (len(line) - len(widths))
        for k, part in enumerate(line):
            widths[k] = max(widths[k], min(len(part), COLUMN_CHARS))
    shown = ("  ".join(part.ljust(w) for part, w in zip(line, widths, strict=False)).rstrip() for line in lines)
    return "\n".join(line for line in shown if line)


def _style_rules(css: str) -> dict[str, bool]:
    """Whether rules hide what their selectors name; rules for some media only are left out."""
    rules: dict[str, bool] = {}
    opened: list[str] = []
    last = ""
    for piece in _BRACES.findall(_COMMENT.sub("", css)):
        if piece == "{":
            opened.append(last.rpartition(";")[2].strip())
        elif piece == "}":
            if len(opened) == 1 and not opened[0].startswith("@") and _SEEN_STYLE.search(last):
                rules |= dict.fromkeys((s.strip() for s in opened[0].split(",")), bool(_UNSEEN_STYLE.search(last)))
            del opened[-1:]
        last = "" if piece in "{}" else piece
    return rules


class PageText:
    """Builds one page's text; ``render`` is the only thing to call."""

    def __init__(self):
        self._boxes = [_Box("page")]
        self._open: list[str] = []
        self._count: dict[str, int] = {}
        self._pre = 0
        self._rules: dict[str, bool] = {}

    def render(self, page: str) -> str:
        at = 0
        while (sign := page.find("<", at)) >= 0:
            self._say(page[at:sign])
            at = self._markup(page, sign)
        self._say(page[at:])
        self._close_to(0)
        return self._boxes[0].text()

    def _say(self, text: str) -> None:
        if self._count.get("svg") and not (self._count.get("text") or self._count.get("foreignobject")):
            return
        if text:
            text = unescape(text) if "&" in text else text
            if self._pre:
                lines = text.split("\n")
                self._boxes[-1].parts += [p for line in lines for p in ((line,), LINE)][:-1] if text.strip() else []
            else:
                self._boxes[-1].parts.append(text)

    def _markup(self, page: str, at: int) -> int:
        """Handle what begins at ``<`` and return where to go on."""
        if page.startswith("<!--", at):
            end = page.find("-->", at + 4)
            return len(page) if end < 0 else end + 3
        if page[at + 1 : at + 2] in ("!", "?"):
            end = page.find(">", at)
            return len(page) if end < 0 else end + 1
        tag = _TAG.match(page, at) or _PLAIN_TAG.match(page, at)
        if not tag:
            if re.match("</?[a-zA-Z]", page[at : at + 3]):
                return len(page)
            self._boxes[-1].parts.append("<")
            return at + 1
        name = tag[2].lower()
        if tag[1]:
            self._end(name)
        elif name in RAW_TEXT:
            end = re.compile(f"</{name}[\\s/>]", re.I).search(page, tag.end())
            if name == "style" and "media" not in tag[3].lower():
                self._rules |= _style_rules(page[tag.end() : end.start() if end else len(page)])
            if name in SHOWN_RAW:
                self._start(name, tag[3])
                text = page[tag.end() : end.start() if end else len(page)].removeprefix("\n")
                self._say(escape(text) if name == "xmp" else text)
                self._end(name)
            return page.find(">", end.start()) + 1 or len(page) if end else len(page)
        else:
            self._start(name, tag[3])
        return tag.end()

    def _breaks(self, name: str) -> bool:
        return name in SPACED or name in PLAIN_BLOCKS or name in LINES and (name != "text" or bool(self._count.get("svg")))

    def _start(self, name: str, attributes: str) -> None:
        if name in FOREIGN_ENDS:
            self._close_nearest(FOREIGN, FOREIGN_TEXT)
        foreign = any(self._count.get(n) for n in FOREIGN)
        if (foreign or name in FOREIGN) and attributes.endswith("/"):
            return
        if name in IMPLIED_ENDS:
            closed, limits = IMPLIED_ENDS[name]
            self._close_nearest(closed, limits)
        box = self._boxes[-1]
        if name == "br":
            box.parts.append(LINE)
        elif self._breaks(name):
            box.parts.append(self._gap(name))
        if name in VOID:
            return
        self._open.append(name)
        self._count[name] = self._count.get(name, 0) + 1
        values = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
        if name in UNSEEN or foreign and name in FOREIGN_UNSEEN or "hidden" in values or self._styled_away(name, values):
            self._open[-1] = f"{name} unseen"
            self._boxes.append(_Box(self._open[-1]))
        elif name == "details" and "open" not in values or name == "summary" and self._open[-2:-1] == ["details closed"]:
            self._open[-1] = f"{name} closed"
            self._boxes.append(_Box(self._open[-1]))
        elif name in ("li", "table", "tr") or name in CELLS:
            self._boxes.append(_Box(name))
            if name in CELLS:
                self._boxes[-1].spans = _number(values.get("colspan", ""), 1000), _number(values.get("rowspan", ""), 65534) or 65534
        self._pre += name in PREFORMATTED

    def _styled_away(self, name: str, values: dict[str, str]) -> bool:
        """Whether the element's own style or a rule for its tag, class or id hides it."""
        style = values.get("style", "")
        if _SEEN_STYLE.search(style):
            return bool(_UNSEEN_STYLE.search(style))
        if not self._rules:
            return False
        classes = values.get("class", "").split()
        # A rule for an id outweighs those for classes, and these one for the tag.
        for names in ([f"#{values.get('id')}"], [f"{name}.{c}" for c in classes], [f".{c}" for c in classes], [name]):
            if known := [self._rules[n] for n in names if n in self._rules]:
                return any(known)
        return False

    def _gap(self, name: str) -> int:
        """A list inside a list item has no empty lines around it."""
        return LINE if name not in SPACED or name in LISTS and self._count.get("li") else SPACE_LINE

    def _end(self, name: str) -> None:
        if name in ("br", "p") and not self._count.get(name):
            self._boxes[-1].parts.append(LINE if name == "br" else SPACE_LINE)
        else:
            self._close_nearest({name}, frozenset() if name in ("table", "html", "body") else {"table"} if name in CELLS | ROWS | GROUPS else CELLS)

    def _close_nearest(self, names, limits) -> None:
        if any(self._count.get(n) for n in names):
            for k in range(len(self._open) - 1, -1, -1):
                name = self._open[k].partition(" ")[0]
                if name in names:
                    self._close_to(k)
                    break
                if name in limits:
                    break

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            entry = self._open.pop()
            name = entry.partition(" ")[0]
            self._count[name] -= 1
            self._pre -= name in PREFORMATTED
            if self._boxes[-1].tag == entry:
                self._fold(self._boxes.pop())
            if self._breaks(name):
                self._boxes[-1].parts.append(self._gap(name))

    def _fold(self, box: _Box) -> None:
        """Lay out a finished box in the one around it."""
        around = self._boxes[-1]
        if box.tag in CELLS:
            cell = re.sub("\n+", "\n", box.text()).strip()
            if around.tag == "tr":
                columns, rows = box.spans
                # Spans add no columns beyond the thousandth.
                around.rows += [(cell, rows)] + [("", rows)] * min(columns - 1, max(0, 1000 - len(around.rows)))
            else:
                around.parts += [LINE, cell, LINE]
        elif box.tag == "tr":
            row = box.rows
            if loose := box.text():
                row.append((loose.replace("\n", " "), 1))
            if around.tag == "table":
                around.rows.append(row)
            else:
                around.parts.append((_table([row]),))
        elif box.tag == "table":
            # Text outside the cells, such as a caption, stands above the rows.
            around.parts += [(t,) for t in (box.text(), _table(box.rows)) if t]
        elif box.tag == "summary closed":
            # Of a closed element only the first summary is shown.
            around.rows = around.rows or [box.text()]
        elif box.tag == "details closed":
            around.parts += [(text,) for text in box.rows if text]
        elif box.tag == "li":
            lists = [t for t in self._open if t in LISTS]
            around.items += 1
            mark = f"{around.items}. " if lists and lists[-1] == "ol" else "- "
            if text := box.text():
                around.parts.append((mark + re.sub("\n(?=[^\n])", "\n" + " " * len(mark), text),))


def _texts(pages: pa.Array) -> pa.Array:
    return pa.array([PageText().render(page or "") for page in pages.to_pylist()], pa.string())


def page_text(html: str) -> Column:
    """Visible text of a column of pages; empty for a NULL or empty page."""
    return F.arrow_udf(_texts, "string")(html)
