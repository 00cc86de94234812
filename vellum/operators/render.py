"""Uploaded JSON explanations rendered into HTML solutions with formula images.

An explanation has eleven text fields; seven are rendered, in a fixed order,
each under its heading. A field that is empty or ``N/A`` is skipped. Inline
formulas ``\\( ... \\)`` are replaced by images first, then display formulas
``\\[ ... \\]`` in what remains; the image ``alt`` is the HTML-escaped formula.
Then every blank line (two line feeds) becomes ``<br>``. Other text is not
escaped. All fields sit inside one paragraph that opens with a banner, and the
whole HTML is stored as a JSON string in which ``<``, ``>`` and ``&`` are
written as Unicode escapes.

Formula images come from a rendering service, called once per distinct
formula over the whole upload (``remote.resolve_images``); the links are
joined back as a map per explanation and substituted with ``aggregate``, so
the text work stays in native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.text import digits_to_long, trim_ws

# The rendered fields as (key in the uploaded JSON, heading), in output order.
RENDERED_FIELDS = (
    ("explain_problem", "Problem Statement"),
    ("concept", "Underlying Concept"),
    ("formula", "Relevant Formulas"),
    ("calculation", "Step-by-Step Calculation"),
    ("tips_and_tricks", "Tips and Tricks"),
    ("common_mistakes", "Common Mistakes"),
    ("incorrect_answer_explanation", "Why Other Options Are Incorrect?"),
)
SKIPPED_VALUES = ("", "N/A")
DEFAULT_BANNER = "<p><b>Generated solution</b><br><br>"

INLINE = r"\\\(([^\n]*?)\\\)"
DISPLAY = r"\\\[([^\n]*?)\\\]"
INLINE_STYLE = "vertical-align: middle;"
DISPLAY_STYLE = "display: block; margin: 10px auto;"


def parse_explanations(lines: DataFrame, file_prefix: str = "explanations_") -> DataFrame:
    """Explanation rows of uploaded CSV files: ``(file_name, line_no, id, payload, reason)``.

    The first line of each file is its header. A cell is CSV-quoted with
    doubled quotes. Rows whose id is not an integer or whose payload is not a
    JSON object get a reason and no payload.
    """
    rows = lines.where(F.col("file_name").startswith(file_prefix) & (F.col("line_no") > 1))
    cells = F.from_csv("line", "id string, unused string, payload string",
                       {"escape": '"', "quote": '"', "mode": "PERMISSIVE"})
    parsed = rows.select("file_name", "line_no", cells.alias("c"))
    obj = F.from_json(F.col("c.payload"), "map<string,string>")
    oid = digits_to_long(trim_ws(F.col("c.id")))
    reason = (F.when(oid.isNull(), F.lit("id is not an integer"))
               .when(obj.isNull(), F.lit("payload is not a JSON object")))
    return parsed.select("file_name", "line_no", oid.alias("id"),
                         F.when(reason.isNull(), obj).alias("payload"), reason.alias("reason"))


def html_escape(c: Column) -> Column:
    """Escape ``& < > ' "`` as HTML entities (ampersand first)."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("'", "&#39;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&#34;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return F.replace(out, F.lit("\u0000"), F.lit("\ufffd"))


def field_formulas(explanations: DataFrame) -> DataFrame:
    """Every formula of the rendered fields, inline ones and display ones, with its field."""
    texts = F.array(*[F.struct(F.lit(k).alias("field"), F.col("payload")[k].alias("text"))
                      for k, _ in RENDERED_FIELDS])
    f = explanations.select("id", F.explode(texts).alias("t")).where(F.col("t.text").isNotNull())
    inline = F.regexp_extract_all("t.text", F.lit(INLINE), 1)
    rest = F.regexp_replace("t.text", INLINE, " ")
    display = F.regexp_extract_all(rest, F.lit(DISPLAY), 1)
    return f.select("id", F.explode(F.array_union(inline, display)).alias("formula"))


def _substitute(text: Column, pattern: str, opener: str, closer: str, style: str,
                links: Column) -> Column:
    found = F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 1))

    def tag(acc, f):
        url = F.coalesce(F.element_at(links, f), F.lit(""))
        img = F.concat(F.lit('<img src="'), url, F.lit('" alt="'), html_escape(f),
                       F.lit(f'" style="{style}">'))
        return F.replace(acc, F.concat(F.lit(opener), f, F.lit(closer)), img)

    return F.aggregate(found, text, tag)


def render_field(text: Column, heading: str, links: Column) -> Column:
    """``<b>heading:</b> html<br><br>``, or ``""`` for a skipped field."""
    html = _substitute(text, INLINE, "\\(", "\\)", INLINE_STYLE, links)
    html = _substitute(html, DISPLAY, "\\[", "\\]", DISPLAY_STYLE, links)
    html = F.replace(html, F.lit("\n\n"), F.lit("<br>"))
    keep = text.isNotNull() & ~text.isin(*SKIPPED_VALUES)
    return F.when(keep, F.concat(F.lit(f"<b>{heading}:</b> "), html, F.lit("<br><br>"))) \
            .otherwise(F.lit(""))


def json_string(c: Column) -> Column:
    """The text as a JSON string literal, with ``<``, ``>``, ``&``, U+2028 and
    U+2029 written as Unicode escapes."""
    listed = F.to_json(F.array(c))
    quoted = F.substr(listed, F.lit(2), F.char_length(listed) - 2)
    for ch, esc in (("<", "\\u003c"), (">", "\\u003e"), ("&", "\\u0026"),
                    ("\u2028", "\\u2028"), ("\u2029", "\\u2029")):
        quoted = F.replace(quoted, F.lit(ch), F.lit(esc))
    return quoted


def render_solutions(explanations: DataFrame, images: DataFrame,
                     banner: str = DEFAULT_BANNER) -> DataFrame:
    """``(id, html, solution)`` per valid explanation row; ``solution`` is the JSON string.

    ``images`` holds ``(formula, image_url)`` for the formulas of these rows.
    """
    ok = explanations.where(F.col("reason").isNull())
    links = (field_formulas(ok).distinct().join(images, "formula", "left")
             .groupBy("id").agg(F.map_from_entries(F.collect_list(
                 F.struct("formula", F.coalesce("image_url", F.lit(""))))).alias("_links")))
    j = ok.join(links, "id", "left").withColumn(
        "_links", F.coalesce("_links", F.create_map().cast("map<string,string>")))
    body = F.concat(F.lit(banner),
                    *[render_field(F.col("payload")[k], h, F.col("_links")) for k, h in RENDERED_FIELDS],
                    F.lit("</p>"))
    return j.select("file_name", "line_no", "id", body.alias("html")).withColumn(
        "solution", json_string(F.col("html")))


def fill_blank_solutions(content: DataFrame, rendered: DataFrame, language: int = 1):
    """Write rendered solutions into legacy content rows whose solution is empty.

    For each id the first rendered row (lowest file, then line) is used. A row
    of that id in ``language`` is written when its stored solution is empty
    after removing one leading and one trailing double quote; a NULL solution
    is left alone. Returns ``(outcomes, new_content)``; outcomes per id are
    ``filled`` with the row count, ``not empty`` or ``no content row``.
    """
    first = (rendered.groupBy("id").agg(
        F.min_by("solution", F.struct("file_name", "line_no")).alias("_new")))
    blank = F.coalesce(F.col("solution").isin("", '"', '""'), F.lit(False))
    hits = (content.where(F.col("language") == language)
                   .select(F.col("qns_id").alias("id"), blank.alias("_blank"))
                   .join(first.select("id"), "id"))
    outcomes = (first.join(hits.groupBy("id").agg(F.count(F.lit(1)).alias("_rows"),
                                                  F.count_if("_blank").alias("_filled")), "id", "left")
                .select("id",
                        F.when(F.col("_rows").isNull(), F.lit("no content row"))
                         .when(F.col("_filled") > 0, F.lit("filled"))
                         .otherwise(F.lit("not empty")).alias("outcome"),
                        F.coalesce("_filled", F.lit(0)).cast("bigint").alias("rows_changed")))
    matched = content.join(first.withColumnRenamed("id", "qns_id"), "qns_id", "left")
    write = (F.col("language") == language) & blank & F.col("_new").isNotNull()
    new_content = matched.select(*[F.when(write, F.col("_new")).otherwise(F.col(c)).alias(c)
                                   if c == "solution" else F.col(c) for c in content.columns])
    return outcomes, new_content
