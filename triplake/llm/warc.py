"""WARC derivatives: linked metadata and plain-text conversion records of web responses.

Records are rows of ``RECORD``: their headers in order, and their block. Every
derivative names the response it comes from in WARC-Refers-To and repeats its
target, date and payload digest, so text can be traced to its capture.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD = "headers map<string,string>, block string"
#: Rows whose records are in memory at once.
ROWS = 500

#: Elements whose content is no text of the page.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.I | re.S)
#: Elements that begin a new line.
_BREAKS = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>", re.I)
_TAGS = re.compile(r"</?[a-z!?][^>]*>", re.I)
_TITLE, _TITLE_END = re.compile(r"<title\b[^>]*", re.I), re.compile("</title", re.I)
_HTML, _LANGUAGE = re.compile(r"<html\b[^>]*", re.I), re.compile(r"\blang\s*=\s*[\"']?([\w-]+)", re.I)
_ANCHOR, _HREF = re.compile(r"<a\b", re.I), re.compile(r"\bhref\s*=\s*", re.I)
_VALUE = re.compile(r"\"([^\"]*)\"|'([^']*)'|([^\s>\"']+)")
#: Put behind a page, it closes a tag that the page leaves open, so that no pattern looks for an end in vain.
_CLOSE = "\0>"


def digest(data: bytes) -> str:
    """A WARC digest: the SHA-1 sum in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*parts: str) -> str:
    """A record id that depends only on what the record is made of, so that reruns agree."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, chr(10).join(parts))}>"


def plain_text(page: str) -> str:
    """The readable text of an HTML page, one line per block; a tag left open at the end is no text."""
    text = html.unescape(_TAGS.sub("", _BREAKS.sub("\n", _HIDDEN.sub(" ", page + _CLOSE))).removesuffix(_CLOSE))
    return "\n".join(filter(None, (" ".join(line.split()) for line in text.split("\n"))))


def title(page: str) -> str:
    """What stands in the page's first title element."""
    start = _TITLE.search(page)
    end = start and _TITLE_END.search(page, start.end())
    return page[start.end() + 1 : end.start()] if end else ""


def language(page: str) -> str:
    """The language that the page's html tag names."""
    return next((found[1] for tag in _HTML.finditer(page) if (found := _LANGUAGE.search(tag[0]))), "")


def links(page: str) -> Iterator[str]:
    """Targets of the page's links, in one pass over its anchor tags."""
    at = close = 0
    while tag := _ANCHOR.search(page, at):
        if close < tag.end():
            close = page.find(">", tag.end())
            close = len(page) if close < 0 else close
        values = (_VALUE.match(page, name.end()) for name in _HREF.finditer(page, tag.end(), close))
        value = next(filter(None, values), None)
        at = value.end() if value else close
        if value:
            yield value[value.lastindex]


def _flat(text: str) -> str:
    """One header or field value: no line breaks."""
    return " ".join(html.unescape(text).split())


def response(page_id: int | None, url: str | None, page: str | None, date: str) -> tuple[dict[str, str], str]:
    """Headers and block of one fetched page's response record."""
    url, page = _flat(url or ""), page or ""
    body = page.encode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n{page}"
    payload, whole = digest(body), block.encode()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id("response", "" if page_id is None else str(page_id), url, date, payload),
        "WARC-Target-URI": url,
        "WARC-Date": date,
        "WARC-Payload-Digest": payload,
        "WARC-Block-Digest": digest(whole),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(whole)),
    }
    return headers, block


def _map_records(rows: DataFrame, make: Callable[..., list[tuple[dict[str, str], str]]]) -> DataFrame:
    """Records that ``make`` gives for each row; the first column is page_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            for begin in range(0, batch.num_rows, ROWS):
                made = [(row[0], *record) for row in zip(*(c[begin : begin + ROWS] for c in columns)) for record in make(*row)]
                ids, headers, blocks = zip(*made) if made else ((), (), ())
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64()), pa.array([list(h.items()) for h in headers], pa.map_(pa.string(), pa.string())), pa.array(blocks, pa.string()),
                ], names=["page_id", "headers", "block"])

    return rows.mapInArrow(run, f"page_id long, {RECORD}")


def _fetched(pages: DataFrame, captured: Column) -> DataFrame:
    date = F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date")
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), date)


def responses(pages: DataFrame, captured: Column) -> DataFrame:
    """Response records of fetched pages (page_id, url, html), with the time of capture.

    A null page is an empty body, a null URL an empty target.
    """
    return _map_records(_fetched(pages, captured), lambda *row: [response(*row)])


def derive(headers: dict[str, str], block: str) -> list[tuple[dict[str, str], str]]:
    """The metadata and the conversion record of one response record."""
    http, _, body = block.partition("\r\n\r\n")
    source = dict(line.split(": ", 1) for line in http.split("\r\n")[1:] if ": " in line)
    fields = [("title", _flat(title(body))), ("language", language(body))]
    fields += [(f"http-{name.lower()}", value) for name, value in source.items()]
    fields += [("outlink", _flat(link)) for link in links(body)]
    made = [
        ("metadata", "application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in fields if value)),
        ("conversion", "text/plain; charset=utf-8", plain_text(body)),
    ]
    kept = {k: headers[k] for k in ("WARC-Target-URI", "WARC-Date") if headers.get(k)}
    return [
        (
            {
                "WARC-Type": kind,
                "WARC-Record-ID": record_id(kind, headers["WARC-Record-ID"]),
                "WARC-Refers-To": headers["WARC-Record-ID"],
                **kept,
                "WARC-Source-Payload-Digest": headers.get("WARC-Payload-Digest") or digest(body.encode()),
                "WARC-Block-Digest": digest(content.encode()),
                "Content-Type": content_type,
                "Content-Length": str(len(content.encode())),
            },
            content,
        )
        for kind, content_type, content in made
    ]


def derivatives(records: DataFrame) -> DataFrame:
    """Metadata and conversion records of every response among ``records`` (page_id, headers, block).

    Records of another type, or without an id, have no derivatives. A page
    without text has an empty conversion record.
    """

    wanted = (F.col("headers")["WARC-Type"] == "response") & F.col("headers")["WARC-Record-ID"].isNotNull()
    rows = records.where(wanted).select("page_id", "headers", "block")
    return _map_records(rows, lambda _, headers, block: derive(dict(headers), block or ""))


def page_derivatives(pages: DataFrame, captured: Column) -> DataFrame:
    """The same records as ``derivatives(responses(pages, captured))``, without passing the responses on."""
    return _map_records(_fetched(pages, captured), lambda *row: derive(*response(*row)))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as compressed WARC files, one per partition, into a new folder."""
    order = F.array(*map(F.lit, ("WARC-Type", "WARC-Record-ID")))
    names = F.array_union(F.array_intersect(order, F.map_keys("headers")), F.map_keys("headers"))
    lines = F.transform(names, lambda n: F.concat(n, F.lit(": "), F.col("headers")[n], F.lit("\r\n")))
    record = F.concat(F.lit("WARC/1.1\r\n"), F.array_join(lines, ""), F.lit("\r\n"), F.col("block"))
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def parse_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an uncompressed WARC file."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines)
        begin = end + 4
        at = begin + int(headers["Content-Length"])
        yield headers, data[begin:at]
        at += 4
