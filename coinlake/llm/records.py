"""Derivatives of archived web responses: linked metadata and plain-text conversion records (WARC 1.1)."""

from __future__ import annotations

import hashlib
import html
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What follows a whole tag name; a hyphen would go on with the name of a custom element.
_END = r"(?=[\s/>])"

#: An svg element that its own tag closes. A slash that ends an unquoted value doesn't.
_EMPTY_SVG = rf"<svg{_END}(?:[^<>=]|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*(?=[\s>])))*/>"

#: Elements whose content is not text, and comments.
_HIDDEN = re.compile(rf"<!--.*?(?:-->|\Z)|{_EMPTY_SVG}|<(script|style|noscript|template|svg){_END}[^>]*>.*?(?:</\1{_END}[^>]*>|\Z)",
                     re.S | re.I)
_TITLE = re.compile(rf"<title{_END}[^>]*>(.*?)</title{_END}", re.S | re.I)
_LANGUAGE = re.compile(rf"<html{_END}[^>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)

#: Elements that begin and end on lines of their own.
_BLOCKS = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|"
    rf"section|table|title|tr|ul){_END}[^>]*>", re.I)
_TAGS = re.compile(r"<[a-zA-Z/!?][^>]*>")
_CELLS = re.compile(r"</t[dh]\s*>", re.I)

_COLUMNS = ("record_type string, record_id string, refers_to string, target_uri string, date string, content_type string, "
            "block_digest string, payload_digest string, block string, record string")


def plain_text(page: str) -> str:
    """Visible text of an HTML page, one line for each block of text."""
    page = _HIDDEN.sub(" ", page)
    page = re.sub(r"\s+", " ", page)
    page = _TAGS.sub("", _CELLS.sub("\t", _BLOCKS.sub("\n", page)))
    lines = (" ".join(line.split()) for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def _digest(block: str) -> str:
    return "sha256:" + hashlib.sha256(block.encode()).hexdigest()


def _record(kind: str, source_id: str, uri: str, date: str, content_type: str, source_digest: str, block: str) -> tuple:
    """A record's columns; its id follows from the response's, so that a second run makes the same one."""
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>"
    digest = _digest(block)
    head = (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {record_id}\r\nWARC-Refers-To: {source_id}\r\n"
            f"WARC-Target-URI: {uri}\r\nWARC-Date: {date}\r\nWARC-Block-Digest: {digest}\r\n"
            f"Content-Type: {content_type}\r\nContent-Length: {len(block.encode())}\r\n\r\n")
    return kind, record_id, source_id, uri, date, content_type, digest, source_digest, block, f"{head}{block}\r\n\r\n"


def _one_line(value: str) -> str:
    return " ".join(value.split())


def derive(source_id: str, uri: str, date: str, headers: str, payload: str, digest: str) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    visible = _HIDDEN.sub(" ", payload)
    title, language = _TITLE.search(visible), _LANGUAGE.search(visible)
    fields = [("source-record", source_id), ("source-payload-digest", digest)]
    fields += [("title", _one_line(html.unescape(title[1])))] if title else []
    fields += [("language", language[1])] if language else []
    fields += [("source-header", _one_line(line)) for line in headers.splitlines() if line.strip()]
    metadata = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return [_record("metadata", source_id, uri, date, "application/warc-fields", digest, metadata),
            _record("conversion", source_id, uri, date, "text/plain; charset=utf-8", digest, plain_text(payload))]


def derive_records(responses: DataFrame, id_col: str) -> DataFrame:
    """Return two records for each response: `metadata` and `conversion`, both referring to it.

    `responses` has `record_id`, `target_uri`, `date`, `headers` (the HTTP header lines), `payload`
    (the HTML) and `payload_digest`. The id column comes first in the result. `record` is the whole
    WARC record, `block` its content. Header lines of the response are kept in the metadata, its
    digest in both. A digest that is missing is computed; other nulls count as empty. Repeated
    responses give equal records.
    """
    texts = ["record_id", "target_uri", "date", "headers", "payload", "payload_digest"]
    source = responses.select(F.col(id_col), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_{c}") for c in texts])
    kind = source.schema[0].dataType.simpleString()
    names = [id_col, *[c.split()[0] for c in _COLUMNS.split(", ")]]
    if id_col in names[1:]:
        raise ValueError(f"the id column can't be named {id_col}, like a column of the result")

    def run(batches):
        for batch in batches:
            made = []
            for source_id, uri, date, headers, payload, digest in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                made += derive(source_id, _one_line(uri), _one_line(date), headers, payload, digest or _digest(payload))
            rows = pa.array([i for i in range(len(batch)) for _ in range(2)], pa.int64())
            columns = zip(*made, strict=True) if made else [[] for _ in names[1:]]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), *(pa.array(c, pa.string()) for c in columns)], names=names)

    return source.mapInArrow(run, f"`{id_col}` {kind}, {_COLUMNS}")
