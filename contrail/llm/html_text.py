"""Main text of web pages by deducing each site's template.

Pages of one host are made from a template.  Its tokens (containers of the markup with their path,
and texts that stand on most pages) occur in the same pattern on all of them: they share an
occurrence vector and so form an equivalence class.  Classes that most pages have make up the
template; what lies between its tokens are slots.  The container around a page's texts in slots is
its article, which is kept whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.url_filter import host_of
from contrail.session import new_work_dir
from contrail.sources.tables import read_table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^<>])*+)>", re.S | re.I)
CONTAINERS = set("html head body nav header footer aside main article section div form table ul ol dl select button".split())
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th blockquote pre figure figcaption hr address summary details center fieldset legend caption".split())
NAMED = re.compile(r"(?:class|id|role)\s*=\s*[\"']?([^\"'>]*)", re.I)
#: Tags, and words of class, id or role, of containers that are never part of an article.
ASIDE = set(
    "head nav navigation menu header footer aside sidebar ad ads advert advertisement banner promo sponsored cookie cookies consent "
    "notice alert popup modal form search select button comment comments reply replies respond share social related newsletter "
    "subscribe breadcrumb breadcrumbs login pagination".split())
#: Containers that hold the article or the whole page, whatever their classes say.
WHOLE = {"html", "body", "main"}
#: Words that tell an article's own header from that of the site.
OF_ARTICLE = {"article", "entry", "post", "story"}
#: Paths through containers that mark articles.
MARKED = re.compile(r"(?:^|/)(?:article|main)(?:[./]|$)")
#: Different articles that a host needs for a template, and the share of their pages that its tokens are on.
LEAST_PAGES, SHARE = 4, 0.6


def blocks_of(html: str) -> list[tuple[str, str]]:
    """(path of containers, text) of every block with text, in page order.

    A path step is a tag with its first class, id or role; steps outside the article start with `!`.
    """
    out: list[tuple[str, str]] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    place, at = "", 0

    def close() -> None:
        if text := " ".join(unescape("".join(parts)).split()):
            out.append((place, text))
        parts.clear()

    for m in MARKUP.finditer(html):
        parts.append(html[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if name == "br":
            parts.append(" ")
        if name not in BLOCKS:
            continue
        close()
        if name in CONTAINERS:
            if not m[2]:
                names = " ".join(NAMED.findall(m[4])).lower()
                marks = {name} | set(re.split(r"[\s_-]+", names)) if name not in WHOLE else set()
                if marks & OF_ARTICLE or any(n in ("article", "main") for n, _ in stack):
                    marks.discard("header")
                aside = bool(marks & ASIDE)
                stack.append((name, f"{'!' * aside}{name}{'.' * bool(names)}{names.split(' ')[0]}"))
            elif any(n == name for n, _ in stack):
                while stack.pop()[0] != name:
                    pass
            place = "/".join(step for _, step in stack)
    parts.append(html[at:])
    close()
    return out


def token(path: str, text: str) -> int:
    """A hash of a text and its place; never 0, which stands for the page itself."""
    return int.from_bytes(blake2b(f"{path}\0{text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True) or 1


def article_of(blocks: list[tuple[str, str]], template: set[int]) -> list[str]:
    """All texts of a page's article, those that are in the template too.

    The article is what stands in `article` and `main` containers.  Where these are missing, or hold less
    than half of the page's own text as teasers do, it is the smallest container around all own text.
    """
    blocks = [(path, text) for path, text in blocks if "!" not in path]
    own = [(path, text) for path, text in blocks if not template or token(path, text) not in template] or blocks
    if 2 * sum(len(text) for path, text in own if MARKED.search(path)) >= sum(len(text) for _, text in own):
        return [text for path, text in blocks if MARKED.search(path)]
    top = commonprefix([path.split("/") for path, _ in own])
    return [text for path, text in blocks if path.split("/")[:len(top)] == top]


def site_templates(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per host with a template: `host` and `template` (tokens).

    Pages with the same longest text are copies of one article and count as one page, so that its
    other texts are not taken for a template.
    """
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(*[batch.column(i).to_pylist() for i in range(2)], strict=True):
                blocks = blocks_of(html or "")
                article = token("", max((text for path, text in blocks if "!" not in path), key=lambda t: (len(t), t), default=""))
                seen = Counter(token(path, text) for path, text in blocks if "!" not in path)
                seen.update({token(path, ""): 1 for path, _ in blocks} | {0: 1})
                rows += [(host, article, *counted) for counted in seen.items()]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], ["host", "article", "token", "n"])

    counted = pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col)).mapInArrow(
        tokens, "host string, article long, token long, n long")
    # The sum of a hash of (article, count) stands for a token's occurrence vector.
    totals = counted.groupBy("host", "token", "article").agg(F.max("n").alias("n")).groupBy("host", "token").agg(
        F.count(F.lit(1)).alias("pages"), F.sum(F.pmod(F.xxhash64("article", "n"), F.lit(2**31))).alias("vector")).where("pages > 1")

    path = f"{new_work_dir(pages.sparkSession, 'templates')}/tokens"
    totals.write.parquet(path)
    totals = pages.sparkSession.read.parquet(path)
    whole = totals.where("token = 0").select("host", F.col("pages").alias("whole")).where(F.col("whole") >= LEAST_PAGES)
    # What is on most pages is no more than a page holds, however many pages a host has.
    often = totals.join(whole, "host").where(F.col("pages") >= SHARE * F.col("whole"))
    classes = often.groupBy("host", "pages", "vector").agg(F.collect_list("token").alias("tokens")).where(F.size("tokens") > 1)
    return classes.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """`pages` without `html_col`, with `text`: the blocks of each page's article, a line each.

    The host's template only helps to find the article; texts that recur within articles stay.
    Character references are decoded and white space within a block becomes one blank.  Without a
    template, as on hosts with under four different articles, a page is judged by itself.  Null and
    empty pages, and those with menus and the like alone, have an empty text.  Repeated rows stay.
    An input column named text is replaced.
    """
    path = f"{new_work_dir(pages.sparkSession, 'templates')}/hosts"
    site_templates(pages, url_col, html_col).write.parquet(path)
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    schema = T.StructType([*[pages.schema[c] for c in kept], T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(article_of(blocks_of(html or ""), set(template or ())))
                     for html, template in zip(*[batch.column(n).to_pylist() for n in ("_html", "_template")], strict=True)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(texts, pa.string())], [*kept, "text"])

    templates = pages.sparkSession.read.parquet(path).select(F.col("host").alias("_host"), F.col("template").alias("_template"))
    rows = pages.select(*kept, F.col(html_col).alias("_html"), host_of(F.col(url_col)).alias("_host"))
    return rows.join(templates, "_host", "left").select(*kept, "_html", "_template").mapInArrow(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
