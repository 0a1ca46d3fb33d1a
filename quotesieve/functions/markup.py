"""Column expressions for extracting tables, rows, cells and links from HTML.

A single pass reduces a page to an *outline* containing only its text and its table and anchor tags. Comments,
scripts, inline tags and row and cell attributes are stripped, and every remaining ``<`` outside a tag starts
a real tag. Rows and cells are then extracted from this much shorter string. Like a browser, the expressions
infer omitted end tags, ignore unmatched ones, and close any elements left open in a truncated page.

Repeated groups use possessive quantifiers to avoid backtracking and recursion on long pages.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    transform,
    when,
)

from quotesieve.functions.entities import unescape_html
from quotesieve.functions.expressions import bind
from quotesieve.functions.nesting import assemble_first_table, assemble_tables
from quotesieve.functions.table_repair import repaired
from quotesieve.functions.text import SPACE_PATTERN, normalize_whitespace

_NAME_END = r"(?=[\s/>])"
_VALUE = r"""(?:"[^"]*"?|'[^']*'?|[^\s>]*)"""
_ATTRIBUTES = rf"(?:[^>=]+|=\s*{_VALUE})*+"
_TAG = rf"/?[a-z][^\s/>]*+{_ATTRIBUTES}>?"
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_UNSHOWN = rf"(?<unshown>script|style){_NAME_END}{_ATTRIBUTES}.*?(?:</\k<unshown>{_NAME_END}[^>]*>?|\z)"
_DECLARATION = r"[!?/][^>]*>?"
_ANY_MARKUP = f"{_COMMENT}|{_UNSHOWN}|{_TAG}|{_DECLARATION}"

# End tags for ``col`` and ``colgroup`` have no effect, so they are dropped.
_TABLE_PARTS = "/?(?:t[dhr]|table|tbody|thead|tfoot|a|caption)|colgroup|col"

# Simple name=value attributes, excluding rowspan and colspan.
_SPANLESS = r"""(?:\s++(?!rowspan|colspan)[\w-]++=(?:"[^"<]*+"|'[^'<]*+'|\w++))*+"""

# In RCDATA elements ``<`` is literal text. A match ends after each ``<``, so the next can detect it is still in RCDATA.
_RCDATA_TAG = f"(?:textarea|title){_NAME_END}"
_RCDATA_TEXT = rf"([^<]*+)(?:</{_RCDATA_TAG}[^>]*>?|(<)|\z)"

_ANCHOR_TAG = rf"</?a{_NAME_END}{_ATTRIBUTES}>"
_TABLE_TAG = rf"</?table{_ATTRIBUTES}>"
# A segment is a table start or end tag plus the outline up to the next such tag. Each match is anchored to the
# end of the previous one, so it cannot start inside an attribute value.
_BETWEEN_TABLE_TAGS = rf"(?:[^<]+|<(?!/?table){_ATTRIBUTES}>)*+"
_TABLE_SEGMENT = rf"(?i)\G{_BETWEEN_TABLE_TAGS}({_TABLE_TAG}{_BETWEEN_TABLE_TAGS})"

# The same segmentation, splitting at every tag except anchors.
_INLINE = rf"(?:[^<]+|{_ANCHOR_TAG})*+"
_TAG_SEGMENT = rf"(?i)\G{_INLINE}(<{_ATTRIBUTES}>{_INLINE})"

# Heuristics for outlines that may need repair: a group end tag not followed by a row or group, a table that starts
# outside a cell, or an anchor that appears to be closed by a cell end tag.
_GROUP = "t(?:body|head|foot)|caption"
_SUSPECT_END_TAG = rf"(?:{_GROUP})>(?!\s*+(?:<(?:tr|{_GROUP}|/table|colgroup|col)>|\z))"
_SUSPECT_TABLE = (
    rf"(?:/t[dhr]|tr|{_GROUP}|colgroup|col|table{_ATTRIBUTES})>{_INLINE}<table"
)
_SUSPECT_ANCHOR = rf"a{_ATTRIBUTES}>[^<]*+</t[dh]>"


def tables(html: Column) -> Column:
    """Extract all tables in start-tag order, each as ``struct<table_pos, depth, start_tag, content>``.

    ``depth`` is the number of enclosing tables. ``content`` is the table's part of the outline,
    excluding nested tables; pass it to :func:`rows`.
    """
    return assemble_tables(_stretches(html))


def find_first_table_by_class(
    html: Column, css_class: str, with_spans: bool = False
) -> Column:
    """Return the first table with the given CSS class as ``struct<content, extent>``, or null if there is none.

    ``extent`` includes nested tables and is the input for :func:`anchors`. If ``with_spans`` is set, cells with a
    rowspan or colspan keep their attributes, and ``content`` must be passed to :func:`parts` instead of :func:`rows`.
    """
    return assemble_first_table(
        _stretches(html, with_spans), lambda start_tag: has_class(start_tag, css_class)
    )


def find_tables_by_class(html: Column, css_class: str) -> Column:
    """Return the content of each table with the given CSS class, in document order."""
    return F.filter(
        tables(html), lambda table: has_class(table["start_tag"], css_class)
    )["content"]


def rows(content: Column) -> Column:
    """Split table content into rows. A cell outside any row implicitly starts a new one."""
    without_anchor_tags = regexp_replace(content, f"(?i){_ANCHOR_TAG}", "")
    return regexp_extract_all(
        without_anchor_tags, lit("(?i)<t[rdh]>(?:[^<]+|</?t[dh]>)*+"), 0
    )


def cells(row: Column, with_headers: bool = True) -> Column:
    """Extract a row's ``td`` cells, plus its ``th`` cells if ``with_headers`` is set. Spans are not expanded.

    Cells are returned undecoded, so callers run :func:`cell_text` only on those they need. A ``</th>`` does not
    close a ``td`` cell, and vice versa.
    """

    def strip_unmatched_tags(cell: Column) -> Column:
        return when(cell.contains("<"), regexp_replace(cell, "<[^>]*>", "")).otherwise(
            cell
        )

    content_pattern = "(?<=d>)(?:[^<]+|</th>)*+|(?:[^<]+|</td>)*+"
    matches = regexp_extract_all(
        row, lit(f"(?i)<{'t[dh]' if with_headers else 'td'}>({content_pattern})"), 1
    )
    return transform(matches, strip_unmatched_tags)


def parts(content: Column) -> Column:
    """Tokenize table content into cells, row tags and group tags, each as ``struct<tag, rowspan, colspan, text>``."""

    def parse_token(token: Column) -> Column:
        def parse_span(name: str) -> Column:
            span = regexp_extract(
                _get_raw_attribute(token, name), r"\A\s*\+?0*([0-9]{1,9})", 1
            ).try_cast("int")
            return coalesce(
                when(~is_plain_td & token.contains("="), span), lit(1)
            ).alias(name)

        # Fast path: nearly all tokens are one of these types, which can be identified without a regex.
        is_plain_td = token.startswith("<td>")
        is_row_start = token == "<tr>"
        is_row_end = token == "</tr>"
        tag = when(is_plain_td, "td").when(is_row_start, "tr").when(is_row_end, "/tr")
        tag = tag.otherwise(lower(regexp_extract(token, r"\A<(/?[A-Za-z]+)", 1)))
        raw_text = when(is_plain_td, substr(token, lit(len("<td>") + 1))).when(
            is_row_start | is_row_end, ""
        )
        text = bind(raw_text.otherwise(token), visible_text)
        return struct(
            tag.alias("tag"),
            parse_span("rowspan"),
            parse_span("colspan"),
            text.alias("text"),
        )

    cell_pattern = (
        rf"<(t[dh]){_NAME_END}{_ATTRIBUTES}>(?:[^<]+|{_ANCHOR_TAG}|</(?!\2)t[dh]>)*+"
    )
    pattern = rf"(?i)\G(?:[^<]+|{_ANCHOR_TAG}|</t[dh]>)*+({cell_pattern}|<[^>]*>)"
    return transform(regexp_extract_all(content, lit(pattern), 1), parse_token)


def cell_text(cell: Column) -> Column:
    """Decode entities and normalize whitespace in a cell returned by :func:`cells`."""
    return normalize_whitespace(unescape_html(cell))


def anchors(extent: Column, css_class: str) -> Column:
    """Extract anchors with the given CSS class from a table's extent, each as its start tag followed by its text."""
    matches = regexp_extract_all(
        extent, lit(f"(?i)<a{_NAME_END}{_ATTRIBUTES}>[^<]*"), 0
    )
    return F.filter(matches, lambda anchor: has_class(anchor, css_class))


def get_attribute(element: Column, name: str) -> Column:
    """Return the decoded value of an attribute in the element's start tag, or an empty string if it is missing."""
    return bind(
        _get_raw_attribute(element, name),
        lambda value: unescape_html(value, in_attribute=True),
    )


def has_class(element: Column, css_class: str) -> Column:
    """Return true if the start tag's ``class`` attribute contains ``css_class`` as a whole token."""
    return _get_raw_attribute(element, "class").rlike(
        rf"(?<!\S){re.escape(css_class)}(?!\S)"
    )


def may_have_class(html: Column, css_class: str) -> Column:
    """Prefilter pages for a CSS class with a substring search instead of parsing. May return false positives."""
    # A character that is literal in the page may be encoded as an entity in the outline.
    return html.contains(css_class.partition("&")[0])


def visible_text(fragment: Column) -> Column:
    """Extract the text of an HTML fragment by stripping tags, decoding entities and normalizing whitespace."""
    without_tags = regexp_replace(fragment, f"(?is)<(?:{_ANY_MARKUP})", "")
    return when(
        fragment.rlike(f"[<&{SPACE_PATTERN}]"), bind(without_tags, cell_text)
    ).otherwise(fragment)


def _stretches(html: Column, with_spans: bool = False) -> Column:
    def parse_segment(segment: Column, index: Column) -> Column:
        tag = regexp_extract(segment, rf"(?i)\A{_TABLE_TAG}", 0)
        is_start = ~segment.startswith("</")
        content = substr(segment, length(tag) + 1)
        return struct(
            index.alias("place"),
            is_start.alias("is_start"),
            tag.alias("tag"),
            content.alias("content"),
        )

    outline = bind(_build_outline(html, with_spans), _repair_outline_if_needed)
    return transform(regexp_extract_all(outline, lit(_TABLE_SEGMENT), 1), parse_segment)


def _repair_outline_if_needed(outline: Column) -> Column:
    """Repair the outline only if it looks malformed, so most pages skip the tag-by-tag pass."""
    is_well_formed = _no_tag_matches(
        outline, f"(?i:/{_SUSPECT_END_TAG}|{_SUSPECT_TABLE}|{_SUSPECT_ANCHOR})"
    )
    return when(is_well_formed, outline).otherwise(
        bind(regexp_extract_all(outline, lit(_TAG_SEGMENT), 1), repaired)
    )


def _build_outline(html: Column, with_spans: bool) -> Column:
    non_tag = "(?![A-Za-z/!?])"
    escaped_html = when(_no_tag_matches(html, non_tag), html).otherwise(
        regexp_replace(html, f"<{non_tag}", "&lt;")
    )
    tags_with_attrs = f"table|a|t[dh](?!{_SPANLESS}>)" if with_spans else "table|a"
    outline_tag = rf"(<(?:{tags_with_attrs}){_NAME_END}{_ATTRIBUTES}|<(?:{_TABLE_PARTS}){_NAME_END}){_ATTRIBUTES}(>)"
    rewrite_pattern = rf"{outline_tag}|<{_RCDATA_TAG}{_ATTRIBUTES}>{_RCDATA_TEXT}|<(?:{_ANY_MARKUP})|\z"
    pattern = rf"(?is)\G(?:(?<=<){_RCDATA_TEXT}|((?:[^<]+|</?t[dhr]>)*+)(?:{rewrite_pattern}))"
    # Mark each literal ``<`` as ``<<``, which cannot otherwise occur at this point, then replace it with an entity.
    return replace(
        regexp_replace(escaped_html, pattern, "$1$2$2$3$4$5$6$7$7"),
        lit("<<"),
        lit("&lt;"),
    )


def _no_tag_matches(text: Column, pattern: str) -> Column:
    """Check that no ``<`` is followed by ``pattern``, which must not match plain cell tags. Faster than a search."""
    return text.rlike(rf"\A(?:[^<]+|(?:</td>)?<td|<(?!{pattern}))*+\z")


def _get_raw_attribute(element: Column, name: str) -> Column:
    """Return the first matching attribute's raw value, skipping other attributes so their values cannot match."""
    name_pattern = rf"{re.escape(name)}(?=[\s/>=])"
    skip_pattern = rf"(?:[\s/]+|(?!{name_pattern})[^\s/>=]+(?:\s*=\s*{_VALUE})?)*+"
    value_pattern = r"""["']?+((?<=")[^"]*|(?<=')[^']*|[^\s>]*)"""
    return regexp_extract(
        element,
        rf"(?i)\A<[a-z]++{skip_pattern}{name_pattern}\s*=\s*+{value_pattern}",
        1,
    )
