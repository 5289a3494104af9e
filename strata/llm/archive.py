"""Derive metadata and plain-text records from archived web responses, and write them as WARC files."""

from __future__ import annotations

import gzip
import html
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Content that is not text; an element that never closes ends with the page.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|hr|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|title|pre|blockquote)\b[^>]*>", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>([^<]*)", re.I)
_ANCHOR = re.compile(r"<a\b([^>]*)>", re.I)
_HREF = re.compile(r"""\bhref\s*=\s*["']([^"'>]*)""", re.I)
_OPENING = re.compile(r"<[a-zA-Z/!?]")
RECORD = ("type string, record_id string, refers_to string, target_uri string, date string, content_type string, "
          "source_headers string, source_digest string, block_digest string, content_length long, block string")


def page_responses(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Saved pages as response records: (record_id, target_uri, date, headers, payload).

    For crawls that kept the pages but not their records. The identifier follows from the page's
    id, address and content, so it is the same in every run; ``date`` is used for all.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    key = F.md5(F.concat_ws("\u0000", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0001")) for c in (id_col, url_col)], payload))
    record_id = F.concat(F.lit("<urn:uuid:"), F.regexp_replace(key, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))
    headers = F.concat(F.lit("Content-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length(payload).cast("string"))
    return pages.select(record_id.alias("record_id"), F.col(url_col).cast("string").alias("target_uri"),
                        F.lit(date).alias("date"), headers.alias("headers"), payload.alias("payload"))


def _digest(data: str) -> str:
    return "sha1:" + b32encode(sha1(data.encode()).digest()).decode()


def complete_tags(page: str) -> str:
    """The page up to a tag that never closes, which browsers drop too.

    Every tag left has an end, so no pattern searches the rest of the page for one in vain."""
    unclosed = _OPENING.search(page, page.rfind(">") + 1)
    return page[: unclosed.start()] if unclosed else page


def outlinks(page: str) -> list[str]:
    """Addresses that the page's anchors name, in order."""
    found = (_HREF.search(attributes) for attributes in _ANCHOR.findall(complete_tags(page)))
    return [html.unescape(href[1]) for href in found if href]


def plain_text(page: str) -> str:
    """Visible text of an HTML page, one line for each block, character references resolved."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", complete_tags(page)))))
    return "\n".join(filter(None, (" ".join(line.split()) for line in text.split("\n"))))


def derived_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for every response, linked to it and to each other.

    ``responses`` holds record_id, target_uri, date, headers and payload (HTML text); other
    columns are ignored. ``refers_to`` is the response's identifier, and its headers and payload
    digest are carried over. The metadata block lists title, text record, headers and links; the
    conversion block is the page's plain text. A null or empty payload gives empty text. Repeated
    responses give repeated records.
    """

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for r in batch.slice(at, 256).to_pylist():
                    page, source = r["payload"] or "", r["record_id"] or ""
                    page_digest = _digest(page)
                    text_id, meta_id = (f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, kind + source)}>"
                                        for kind in ("conversion", "metadata"))
                    title = _TITLE.search(complete_tags(page))
                    fields = [("title", html.unescape(title[1]).strip() if title else ""), ("conversion", text_id),
                              *(("source-header", h) for h in (r["headers"] or "").splitlines() if h),
                              *(("outlink", link) for link in outlinks(page))]
                    meta = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in fields)
                    for kind, record_id, content_type, block in (
                            ("metadata", meta_id, "application/warc-fields", meta),
                            ("conversion", text_id, "text/plain; charset=utf-8", plain_text(page))):
                        rows.append({
                            "type": kind, "record_id": record_id, "refers_to": r["record_id"], "target_uri": r["target_uri"],
                            "date": r["date"], "content_type": content_type, "source_headers": r["headers"],
                            "source_digest": page_digest, "block_digest": _digest(block),
                            "content_length": len(block.encode()), "block": block})
                yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    return responses.select("record_id", "target_uri", "date", "headers", "payload").mapInArrow(derive, RECORD)


_SCHEMA = pa.schema([(name, pa.int64() if kind == "long" else pa.string())
                     for name, kind in (field.split() for field in RECORD.split(", "))])


def warc_record(record: dict) -> bytes:
    """A record in WARC/1.1 form."""
    fields = {"WARC-Type": record["type"], "WARC-Record-ID": record["record_id"], "WARC-Refers-To": record["refers_to"],
              "WARC-Target-URI": record["target_uri"], "WARC-Date": record["date"],
              "WARC-Block-Digest": record["block_digest"], "WARC-Source-Payload-Digest": record["source_digest"],
              "Content-Type": record["content_type"], "Content-Length": record["content_length"]}
    head = "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n{record['block']}\r\n\r\n".encode()


def write_warc_files(records: DataFrame, folder: str) -> DataFrame:
    """Write records as gzipped WARC files under ``folder``, which all executors reach: (record_id, file, offset, length).

    A task that runs twice leaves a second file, which no row of the result's Parquet table names.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            out = out or store.open_output_stream(f"{path}/{name}", compression=None)
            places = []
            for record in batch.to_pylist():
                member = gzip.compress(warc_record(record), 6, mtime=0)
                out.write(member)
                places.append((record["record_id"], name, offset, len(member)))
                offset += len(member)
            if places:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*places, strict=True)],
                                                 names=["record_id", "file", "offset", "length"])
        if out:
            out.close()

    records.mapInArrow(write, "record_id string, file string, offset long, length long").write.parquet(f"{folder}/index")
    return records.sparkSession.read.parquet(f"{folder}/index")
