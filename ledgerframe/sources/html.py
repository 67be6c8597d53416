"""Table extraction from stored HTML pages, run inside Spark tasks.

Pages are parsed once with the standard library's ``html.parser`` (no HTML
library is required on executors). The parser keeps only what the statement
and listing jobs need: the first matching table per key, as rows of cell
texts, and the page's currency text. Cell rules:

* elements styled ``display:none`` are removed with their content;
* a cell spanning k columns or rows is repeated k times (a span of over a
  million columns counts as one); short rows are padded with nulls to the
  widest row of the table;
* text is trimmed and white-space runs become one space (a no-break space
  counts as white space); entities are decoded;
* in ``statement`` mode, empty cells and ``N/A`` are null and cells made only
  of digits, commas, signs and points lose their commas.

Row order is head rows (``thead``, else the leading rows made only of ``th``
cells, leaving out rows without text), then body rows, then ``tfoot`` rows.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

_WS = re.compile(r"\s+")
_HIDDEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_NUMERIC_ONLY = re.compile(r"[0-9,+\-.]*[0-9][0-9,+\-.]*")
# Elements that never hold content, so they are never pushed on the stack.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# A cell cannot span more columns than this; what claims to is a mistake in the page.
_MAX_COLSPAN = 1_000_000


def _classes(attrs: dict) -> set[str]:
    return set((attrs.get("class") or "").split())


def _span(value) -> int:
    try:
        n = int(str(value).strip())
    except (TypeError, ValueError):
        return 1
    return max(n, 1)


def clean_cell(text: str | None, statement_mode: bool = True) -> str | None:
    """Trim, collapse white space and apply the null and comma rules to one cell text."""
    if text is None:
        return None
    t = _WS.sub(" ", text).strip()
    if t == "":
        return None
    if statement_mode:
        if t == "N/A":
            return None
        if _NUMERIC_ONLY.fullmatch(t):
            t = t.replace(",", "")
    return t


class _Cell:
    __slots__ = ("parts", "colspan", "rowspan", "is_th")

    def __init__(self, colspan: int, rowspan: int, is_th: bool):
        self.parts: list[str] = []
        self.colspan = colspan
        self.rowspan = rowspan
        self.is_th = is_th


class _Table:
    def __init__(self, key: str):
        self.key = key
        self.rows: list[tuple[str | None, list[_Cell]]] = []
        self.section: str | None = None
        self.row: list[_Cell] | None = None
        self.cell: _Cell | None = None

    def end_cell(self):
        self.cell = None

    def end_row(self):
        self.end_cell()
        self.row = None

    def start_row(self):
        self.end_row()
        self.row = []
        self.rows.append((self.section, self.row))

    def start_cell(self, attrs: dict, is_th: bool):
        self.end_cell()
        if self.row is None:
            self.start_row()
        self.cell = _Cell(_span(attrs.get("colspan")), _span(attrs.get("rowspan")), is_th)
        self.row.append(self.cell)


class _PageParser(HTMLParser):
    """Collects the first table per key and the own text of elements holding a marker."""

    def __init__(self, table_key, marker: str | None):
        super().__init__(convert_charrefs=True)
        self._table_key = table_key
        self._marker = marker
        self.stack: list[list] = []  # [tag, hidden, content_key, own_text_parts, order]
        self.hidden = 0
        self.tables: dict[str, _Table] = {}
        self.current: _Table | None = None
        self.table_depth = 0  # open <table> elements inside the current capture
        self.order = 0
        self.marked: list[tuple[int, list[str]]] = []

    # element stack ---------------------------------------------------------
    def _content_key(self):
        for entry in reversed(self.stack):
            if entry[2] is not None:
                return entry[2]
        return None

    def handle_starttag(self, tag, attrs_list):
        attrs = {k: (v if v is not None else "") for k, v in attrs_list}
        hidden = bool(_HIDDEN.search(attrs.get("style") or ""))
        if tag in _VOID:
            if tag == "br" and self.current is not None and self.current.cell is not None and not self.hidden:
                self.current.cell.parts.append(" ")
            return
        self._table_event_start(tag, attrs, hidden)
        key = None
        if tag == "div":
            key = ("div", frozenset(_classes(attrs)))
        self.order += 1
        entry = [tag, hidden, key, [], self.order]
        self.stack.append(entry)
        if self._marker is not None:
            self.marked.append((self.order, entry[3]))
        if hidden:
            self.hidden += 1

    def handle_startendtag(self, tag, attrs_list):
        attrs = {k: (v if v is not None else "") for k, v in attrs_list}
        if tag == "br" and self.current is not None and self.current.cell is not None and not self.hidden:
            self.current.cell.parts.append(" ")
            return
        if tag in ("td", "th") and not self.hidden and self.current is not None and self.table_depth == 1:
            self.current.start_cell(attrs, tag == "th")
            self.current.end_cell()

    def handle_endtag(self, tag):
        if tag in _VOID:
            return
        if not any(e[0] == tag for e in self.stack):
            return
        while self.stack:
            entry = self.stack.pop()
            if entry[1]:
                self.hidden -= 1
            self._table_event_end(entry[0])
            if entry[0] == tag:
                break

    def handle_data(self, data):
        if self.stack and self._marker is not None:
            self.stack[-1][3].append(data)
        if self.hidden or self.current is None or self.current.cell is None or self.table_depth != 1:
            return
        self.current.cell.parts.append(data)

    # tables ----------------------------------------------------------------
    def _table_event_start(self, tag, attrs, hidden):
        t = self.current
        if tag == "table":
            if t is not None:
                self.table_depth += 1
                return
            if self.hidden or hidden:
                return
            key = self._table_key(_classes(attrs), self._enclosing_div_classes())
            if key is not None and key not in self.tables:
                self.current = _Table(key)
                self.table_depth = 1
            return
        if t is None or self.table_depth != 1 or self.hidden or hidden:
            return
        if tag in ("thead", "tbody", "tfoot"):
            t.end_row()
            t.section = tag
        elif tag == "tr":
            t.start_row()
        elif tag in ("td", "th"):
            t.start_cell(attrs, tag == "th")

    def _table_event_end(self, tag):
        t = self.current
        if t is None:
            return
        if tag == "table":
            self.table_depth -= 1
            if self.table_depth == 0:
                t.end_row()
                self.tables[t.key] = t
                self.current = None
            return
        if self.table_depth != 1:
            return
        if tag in ("td", "th"):
            t.end_cell()
        elif tag == "tr":
            t.end_row()
        elif tag in ("thead", "tbody", "tfoot"):
            t.end_row()
            t.section = None

    def _enclosing_div_classes(self) -> list[frozenset]:
        return [e[2][1] for e in self.stack if e[2] is not None and e[2][0] == "div"]

    def close(self):
        super().close()
        while self.stack:
            self.handle_endtag(self.stack[-1][0])
        if self.current is not None:
            self.current.end_row()
            self.tables.setdefault(self.current.key, self.current)
            self.current = None

    def marked_text(self) -> str | None:
        """Own text of the first element (in document order) whose own text holds the marker."""
        for _, parts in self.marked:
            text = "".join(parts)
            if self._marker in text:
                return text
        return None


def _grid(table: _Table, statement_mode: bool, with_foot: bool = True) -> tuple[int, list[list[str | None]]] | None:
    """Head rows count and padded rows of cell texts; None when the table has no body rows."""
    rows = table.rows
    has_thead = any(sec == "thead" for sec, _ in rows)
    if has_thead:
        head = [r for sec, r in rows if sec == "thead"]
        body = [r for sec, r in rows if sec not in ("thead", "tfoot")]
    else:
        n_lead = 0
        for sec, r in rows:
            if sec == "tfoot" or not r or not all(c.is_th for c in r):
                break
            n_lead += 1
        head = [r for _, r in rows[:n_lead]]
        body = [r for sec, r in rows[n_lead:] if sec != "tfoot"]
    foot = [r for sec, r in rows if sec == "tfoot" and with_foot]
    head = [r for r in head if any(_WS.sub("", "".join(c.parts)) for c in r)]
    if not body:
        return None
    ordered = head + body + foot
    out: list[list[str | None]] = []
    pending: dict[int, list] = {}  # column -> [text, rows left]
    for r in ordered:
        line: list[str | None] = []
        col = 0

        def fill_pending():
            nonlocal col
            while col in pending:
                entry = pending[col]
                line.append(entry[0])
                entry[1] -= 1
                if entry[1] == 0:
                    del pending[col]
                col += 1

        for cell in r:
            fill_pending()
            text = clean_cell("".join(cell.parts), statement_mode)
            for _ in range(cell.colspan if cell.colspan <= _MAX_COLSPAN else 1):
                line.append(text)
                if cell.rowspan > 1:
                    pending[col] = [text, cell.rowspan - 1]
                col += 1
        while pending and max(pending) >= col:
            if col in pending:
                fill_pending()
            else:
                line.append(None)
                col += 1
        out.append(line)
    width = max((len(r) for r in out), default=0)
    for r in out:
        r.extend([None] * (width - len(r)))
    return len(head), out


def parse_statement_page(html: str, statements, marker: str | None = None):
    """Tables of a statement page and the text of its currency element.

    For each statement type ``t`` the first ``table.commonTable`` inside a
    ``div.content.content_t`` is taken. Returns ``(marked_text, tables)`` where
    ``tables`` maps a statement type to ``(header_rows, rows)`` and leaves out
    types whose table is absent or has no body rows.
    """
    wanted = {f"content_{s}": s for s in statements}

    def table_key(table_classes, div_classes):
        if "commonTable" not in table_classes:
            return None
        for classes in reversed(div_classes):
            if "content" in classes:
                for c in classes:
                    if c in wanted:
                        return wanted[c]
        return None

    p = _PageParser(table_key, marker)
    p.feed(html or "")
    p.close()
    tables = {}
    for key, table in p.tables.items():
        g = _grid(table, statement_mode=True)
        if g is not None:
            tables[key] = g
    return (p.marked_text() if marker else None), tables


def parse_marked_text(html: str, marker: str) -> str | None:
    """Own text of the first element whose own text contains ``marker``; None when there is none."""
    p = _PageParser(lambda a, b: None, marker)
    p.feed(html or "")
    p.close()
    return p.marked_text()


def parse_class_table(html: str, table_class: str):
    """``(header_rows, rows)`` of the first ``table.<table_class>`` of a page without its foot, or None."""

    def table_key(table_classes, div_classes):
        return "t" if table_class in table_classes else None

    p = _PageParser(table_key, None)
    p.feed(html or "")
    p.close()
    t = p.tables.get("t")
    return None if t is None else _grid(t, statement_mode=False, with_foot=False)
