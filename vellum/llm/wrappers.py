"""Main text of web pages, found by wrappers inferred for each host.

Pages of a host are made by one template. Its wrapper is a regular expression
without unions over tags and text slots: parts that repeat become groups with
``+`` and parts that some pages lack become groups with ``?``. Every page is
aligned with the wrapper so far. The slots inside the element that holds
most of the host's text are its main text. Menus, comments and the like are
left out; names only hint at them, and an element that holds most of the text
that differs between pages is never one of them. Where no article or main element
marks the text, elements whose blocks are all the same on nearly all pages of the
host belong to its template and hold no slots.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.llm.storage import stored
from vellum.operators.skew import splittable
from vellum.session import cut_lineage
from vellum.sources.tables import read_table

TEXT = "#"

#: Elements that structure a page. All other tags are inline or end a block.
CONTAINERS = frozenset("html head body main article section div aside nav header footer form ul ol dl table".split())
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre br hr figure figcaption "
                   "address details summary title option label legend".split())

#: Elements that are not shown as text of the page.
HIDDEN = frozenset("head select iframe svg template".split())

#: Elements, and words in the class, id or role of one, that seldom hold main text.
ASIDE = frozenset("head nav header footer aside form button select menu dialog iframe svg template".split())
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement advertising banner sponsored promo cookie cookies consent "
                        "notice gdpr popup modal newsletter subscribe menu nav navigation navbar breadcrumb breadcrumbs "
                        "sidebar header footer comment comments disqus related share sharing social search "
                        "complementary contentinfo".split())

_NESTED = CONTAINERS | ASIDE

#: An element holds the main text if this part of the text around it is inside it.
MOST = 0.6

#: Elements nested more deeply than this are taken as one with the element at this depth, but for asides.
DEEPEST = 30

#: A block is part of the template if this share of a host's different pages has it, of this many pages at least.
CONSTANT = 0.9
LEAST_PAGES = 3

#: Longest group of parts that is looked for when repeats are folded.
LONGEST_REPEAT = 6

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|textarea)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"""
                    r"""|<(/?)([a-z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)|([^<]+|<)""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


def blocks(html: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """The text blocks of a page, each with the elements that it lies in and the number of the innermost one.

    Elements that are never closed end with the one around them, and stray
    closing tags are passed over, so cut and untidy pages can be read too.
    """
    path, pieces, numbers, opened = [], [], [0], 0

    def block():
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        return [(shallow(path), text, numbers[-1])] if text else []

    for match in _TOKEN.finditer(html):
        _, closing, tag, attributes, text = match.groups()
        if text:
            pieces.append(text)
        elif tag and (tag := tag.lower()) in _NESTED:
            yield from block()
            if not closing:
                words = sorted({w for names in _NAMES.findall(attributes) for w in re.split(r"[^a-z]+", names.lower())
                                if w in ASIDE_WORDS})
                path.append(".".join([tag, *words[:1]]))
                numbers.append(opened := opened + 1)
            elif tag in (open_tags := [name.split(".")[0] for name in path]):
                at = len(path) - 1 - open_tags[::-1].index(tag)
                del path[at:], numbers[at + 1:]
        elif tag in BLOCKS:
            yield from block()
    yield from block()


def shallow(path: list[str]) -> tuple[str, ...]:
    """The elements around a block down to the deepest that counts, and the first with a hint at an aside below that."""
    return (*path[:DEEPEST], *[name for name in path[DEEPEST:] if "." in name or name in ASIDE][:1])


def hinted(path: tuple[str, ...]) -> Iterator[tuple[str, ...]]:
    """The elements around a block whose names hint at an aside; a header inside an article holds its title."""
    in_article = False
    for depth, name in enumerate(path, 1):
        tag, _, word = name.partition(".")
        if (word or tag in ASIDE) and not (in_article and (word or tag) == "header"):
            yield path[:depth]
        in_article = in_article or tag == "article"


def is_aside(path: tuple[str, ...], asides: frozenset[str]) -> bool:
    """Whether a block is hidden or lies in one of the host's asides."""
    return any(name.split(".")[0] in HIDDEN for name in path) or any("/".join(p) in asides for p in hinted(path))


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest())


def page_elements(host: str, html: str | None) -> tuple[list[str], list[int], list[int], list[int]]:
    """The elements of a page with a hint, and for each block shown the number of the innermost one around it
    (-1: none), a digest of its host and text, and its length."""
    found = [(["/".join(e) for e in hinted(path)], text) for path, text, _ in blocks(html or "") if not is_aside(path, frozenset())]
    elements = sorted({e for around, _ in found for e in around})
    number = {e: k for k, e in enumerate(elements)}
    return (elements, [number[around[-1]] if around else -1 for around, _ in found],
            [digest(f"{host}\n{text}") >> 1 for _, text in found], [len(text) for _, text in found])


def host_asides(pages: DataFrame) -> DataFrame:
    """``host`` and ``asides``: its elements with a hint that hold less than most of the text that differs between
    the pages they are on.

    All pages of a host count, copies of a page once. Text is the same if over half
    of the pages with the element have it, or over half of all pages with any hint.
    Text on one page only is summed up before anything is counted by element.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(host, *page_elements(host, html)) for host, html in zip(frame["host"], frame["html"])]
            yield pd.DataFrame([page for page in found if page[1]], columns=["host", "elements", "inside", "texts", "sizes"])

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            pages, sizes = Counter(), Counter()
            for layout, *found in zip(frame["layout"], frame["inside"], frame["texts"], frame["sizes"]):
                seen = set()
                for inside, text, size in zip(*(column.tolist() for column in found)):
                    pages[layout, inside, text] += text not in seen
                    sizes[layout, inside, text] += size
                    seen.add(text)
            yield pd.DataFrame([(*key, n, sizes[key]) for key, n in pages.items()],
                               columns=["layout", "inside", "text", "n", "size"])

    different = cut_lineage(pages.mapInPandas(read, "host string, elements array<string>, inside array<int>, "
                                                    "texts array<long>, sizes array<long>").distinct()
                            .withColumn("layout", F.xxhash64("host", "elements")))
    layouts = stored(different.groupBy("layout", "host", "elements").agg(F.count("*").alias("pages")), "layouts")
    # The host itself, named "", stands for all of its pages.
    element = F.explode(F.concat(F.array(F.lit("")), "elements")).alias("element")
    totals = layouts.select("host", "pages", element).groupBy("host", "element").agg(F.sum("pages").alias("pages"))
    of_text = Window.partitionBy("text")
    texts = (different.select("layout", "inside", "texts", "sizes")
             .mapInPandas(counted, "layout long, inside int, text long, n long, size long")
             .repartition("text").withColumn("on_host", F.sum("n").over(of_text))
             .withColumn("text", F.when(F.col("on_host") > 1, F.col("text")))
             .groupBy("layout", "inside", "text").agg(F.sum("n").alias("n"), F.sum("size").alias("size")))
    around = F.concat(F.when(F.col("inside") >= 0, F.get("elements", "inside")).otherwise(""), F.lit("/"))
    held = (texts.join(layouts, "layout").select("host", "text", "n", "size", around.alias("around"), element)
            .groupBy("host", "element", "text").agg(
                F.sum("n").alias("n"), F.sum("size").alias("size"),
                F.sum(F.when(F.expr("startswith(around, element || '/')"), F.col("size")).otherwise(0)).alias("inside")))
    same = F.col("text").isNotNull() & (F.col("pages") > 1) & (2 * F.col("n") > F.col("pages"))
    judged = cut_lineage(held.join(totals, ["host", "element"]).withColumn("same", same))
    common = judged.where("element = '' AND same").select("host", "text")
    differing = judged.where("element != ''").withColumn("size", F.when(F.col("same"), 0).otherwise(F.col("size"))).withColumn(
        "inside", F.when(F.col("same"), 0).otherwise(F.col("inside"))).join(common, ["host", "text"], "left_anti")
    kept = differing.groupBy("host", "element").agg(F.sum("inside").alias("inside"), F.sum("size").alias("size")).where(
        (F.col("inside") > 0) & (F.col("inside") >= MOST * F.col("size"))).select("host", "element")
    return (totals.where("element != ''").join(kept, ["host", "element"], "left_anti")
            .groupBy("host").agg(F.sort_array(F.collect_list("element")).alias("asides")))


def skeleton(paths: list[tuple[str, ...]]) -> tuple:
    """The page as nested parts: text slots, and elements with their own parts; repeats are folded."""
    parts, start = [], 0
    while start < len(paths):
        if not paths[start]:
            parts.append(TEXT)
            start += 1
            continue
        end = start
        while end < len(paths) and paths[end][:1] == paths[start][:1]:
            end += 1
        parts.append((paths[start][0], skeleton([p[1:] for p in paths[start:end]])))
        start = end
    return folded(tuple(parts))


def folded(parts: tuple) -> tuple:
    """Turn neighbouring equal groups of parts into one repeated group."""
    for size in range(1, LONGEST_REPEAT + 1):
        found, at = [], 0
        while at < len(parts):
            unit, end = parts[at:at + size], at + size
            while len(unit) == size and parts[end:end + size] == unit:
                end += size
            if end > at + size:
                found.append(("+", unit))
            else:
                found.append(parts[at])
                end = at + 1
            at = end
        parts = tuple(found)
    return parts


def aligned(a: tuple, b: tuple) -> tuple:
    """The narrowest wrapper of this form that covers both; mismatches become optional or repeated groups."""
    if a == b:
        return a
    names = lambda parts: [_core(part)[0] for part in parts]
    found = []
    for kind, a1, a2, b1, b2 in SequenceMatcher(None, names(a), names(b), autojunk=False).get_opcodes():
        if kind == "equal":
            found += map(_joined, a[a1:a2], b[b1:b2])
        else:
            found += [part if part[0] == "?" else ("?", (part,)) for part in a[a1:a2] + b[b1:b2]]
    return folded(tuple(found))


def _core(part) -> tuple[str, tuple, frozenset]:
    """What a part is called in alignment, its inner parts, and whether it is repeated or optional."""
    marks = set()
    while part[0] in ("+", "?") and len(part[1]) == 1:
        marks.add(part[0])
        part = part[1][0]
    return ("#", (), marks) if part == TEXT else (str(part) if part[0] in ("+", "?") else part[0], part[1], marks)


def _joined(a, b):
    name, inner, marks = _core(a)
    _, other, more = _core(b)
    part = TEXT if name == TEXT else (name, aligned(inner, other)) if inner != other else _bare(a)
    for mark in sorted(marks | more):
        part = (mark, (part,))
    return part


def _bare(part):
    while part[0] in ("+", "?") and len(part[1]) == 1:
        part = part[1][0]
    return part


def slots(parts: tuple, path: tuple = ()) -> Iterator[tuple[str, ...]]:
    """The elements around each text slot of a wrapper."""
    for part in parts:
        if part == TEXT:
            yield path
        else:
            yield from slots(part[1], path if part[0] in ("+", "?") else (*path, part[0]))


def written(parts: tuple) -> str:
    """The wrapper as a regular expression over tags and text slots."""
    return "".join(TEXT if p == TEXT else f"({written(p[1])}){p[0]}" if p[0] in ("+", "?")
                   else f"<{p[0]}>{written(p[1])}</{p[0]}>" for p in parts)


def main_element(wrapper: tuple, sizes: dict[tuple[str, ...], int], asides: frozenset[str]) -> tuple[str, ...]:
    """Go from the page down while one element holds most of the text; an article or main element ends the way."""
    held = Counter()
    for path in set(slots(wrapper)):
        if not is_aside(path, asides):
            for depth in range(len(path) + 1):
                held[path[:depth]] += sizes.get(path, 0)
    at = ()
    while not at or at[-1].split(".")[0] not in ("article", "main"):
        inner = [p for p in held if len(p) == len(at) + 1 and p[:-1] == at]
        best = max(sorted(inner), key=held.get, default=None)
        if best is None or held[best] < MOST * held[at] or not held[best]:
            return at
        at = best
    return at


def _host_of(url: str = "url"):
    return F.coalesce(F.lower(F.regexp_extract(F.col(url).cast("string"), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``wrapper``, ``main`` (the path of the element with the main text) and ``asides`` for each host.

    Each task merges its own pages of a host first, so one wrapper per task and host is shuffled.
    """
    def merged(rows: Iterator[tuple[str, tuple, dict]]) -> dict[str, list]:
        hosts: dict[str, list] = {}
        for host, parts, sizes in rows:
            state = hosts.setdefault(host, [parts, Counter()])
            state[0] = aligned(state[0], parts)
            state[1].update(sizes)
        return hosts

    def page(host: str, html: str | None):
        sizes, found = Counter(), [*blocks(html or "")]
        for path, text, _ in found:
            sizes[path] += len(text)
        return host, skeleton([path for path, *_ in found]), sizes

    def per_task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hosts = merged(page(host, html) for frame in frames for host, html in zip(frame["host"], frame["html"]))
        yield pd.DataFrame([(host, repr((parts, dict(sizes)))) for host, (parts, sizes) in hosts.items()],
                           columns=["host", "state"])

    def per_host(frame: pd.DataFrame) -> pd.DataFrame:
        from ast import literal_eval
        states = sorted(frame["state"])
        [(host, (parts, sizes))] = merged((frame["host"][0], *literal_eval(s)) for s in states).items()
        asides = sorted(frame["asides"][0])
        return pd.DataFrame([(host, written(parts), "/".join(main_element(parts, sizes, frozenset(asides))), asides)],
                            columns=["host", "wrapper", "main", "asides"])

    known = pages.select(_host_of().alias("host"), F.col("html").cast("string"))
    none = F.array().cast("array<string>")
    return (known.mapInPandas(per_task, "host string, state string")
            .join(stored(host_asides(known), "asides"), "host", "left").withColumn("asides", F.coalesce("asides", none))
            .groupBy("host").applyInPandas(per_host, "host string, wrapper string, main string, asides array<string>"))


def main_blocks(html: str | None, main: str, asides: frozenset[str]) -> list[tuple[str, int]]:
    """The text blocks in the host's main element, or all but asides on a page that lacks it, with their element's number."""
    found = [(path, text, number) for path, text, number in blocks(html or "") if not is_aside(path, asides)]
    element = tuple(main.split("/")) if main else ()
    inside = [block for block in found if block[0][:len(element)] == element]
    return [(text, number) for _, text, number in inside or found]


def main_text(html: str | None, main: str, asides: frozenset[str], constant: frozenset[int] = frozenset()) -> str:
    """The main blocks without elements of the template, unless these hold most of the text: then pages are copies."""
    found = main_blocks(html, main, asides)
    size = lambda rows: sum(len(text) for text, _ in rows)
    if constant:
        varied = {number for text, number in found if digest(text) >> 1 not in constant}
        own = [block for block in found if block[1] in varied]
        found = own if 2 * size(own) >= size(found) else found
    return "\n".join(text for text, _ in found)


def constant_blocks(pages: DataFrame) -> DataFrame:
    """``host`` and ``constant``, the digests of its template's own text, from pages with their host's wrapper.

    Every page with text counts, and copies of a page count once.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [sorted({digest(text) >> 1 for text, _ in main_blocks(html, main, frozenset(asides))})
                     for html, main, asides in zip(frame["html"], frame["main"], frame["asides"])]
            yield pd.DataFrame({"host": frame["host"], "blocks": found})

    unmarked = pages.where(~F.col("main").rlike(r"(^|/)(article|main)(\.[a-z]+)?$")).select("host", "html", "main", "asides")
    different = cut_lineage(unmarked.mapInPandas(read, "host string, blocks array<long>")
                            .where(F.size("blocks") > 0).distinct())
    hosts = different.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    return (different.select("host", F.explode("blocks").alias("block")).groupBy("host", "block").count()
            .where(F.col("count") >= LEAST_PAGES).join(splittable(hosts), "host")
            .where(F.col("count") >= CONSTANT * F.col("pages"))
            .groupBy("host").agg(F.collect_list("block").alias("constant")))  # at most about as many as a page has


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Blocks of text come in page order, one per line, with white space
    collapsed and character references decoded. A page without html, or without text
    outside menus and the like, has an empty text. Pages without a url are
    treated as those of one more host. Other columns are ignored.
    """
    hosts = stored(infer_wrappers(pages), "wrappers").select("host", "main", "asides")
    known = pages.select("page_id", "url", F.col("html").cast("string"), _host_of().alias("host"))
    constant = stored(constant_blocks(known.join(hosts, "host")), "constant")
    none = F.array().cast("array<long>")
    # Stored, so that its size is known and the pages needn't be shuffled if it is small.
    hosts = stored(hosts.join(constant, "host", "left").withColumn("constant", F.coalesce("constant", none)), "templates")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["text"] = [main_text(html, main, frozenset(asides), frozenset(constant)) for html, main, asides, constant
                             in zip(*map(frame.pop, ("html", "main", "asides", "constant")))]
            yield frame

    schema = pages.select("page_id", "url").schema.add("text", "string")
    return (known.join(hosts, "host").select("page_id", "url", "html", "main", "asides", "constant")
            .mapInPandas(read, schema)
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page."""
    return extracted(read_table(spark, root, "pages"))
